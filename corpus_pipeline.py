"""From raw documents to token ids for training.

Five stages in order: documents of poor quality go; of each group of near
copies one stays; passages that an earlier document has are cut; documents that
hold benchmark items go; the rest is encoded.  Each stage is written to the
shared folder before the next one reads it, so a lost executor costs at most
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import benchmark_leaks, bpe, near_copies, quality, substrings
from tessera.llm.jobs import tokenizer_file
from tessera.session import new_output_dir, read_table, write_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that fail the quality rules."""
    return quality.keep_good(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    return near_copies.keep_first(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts the passages that an earlier document has."""
    return substrings.cut_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that hold an item of the benchmark."""
    return benchmark_leaks.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the texts: ``doc_id``, ``ids`` and ``n_tokens``."""
    return bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken")).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_copy),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_output_dir(spark, "corpus"))
    return docs
