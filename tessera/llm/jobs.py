"""The operators applied to whole tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import benchmark_leaks, bpe, chat, main_text, near_copies, packing, ppm, quality, substrings, token_store, url_filter
from tessera.llm.exprs import words
from tessera.session import new_output_dir, read_table

#: Which parts of the crawled sites are used.
SITE_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judges every document by the quality rules."""
    return quality.judge_documents(read_table(spark, sf_dir, "documents"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judges the URL of every page by the site rules and the general rules."""
    return url_filter.filter_urls(read_table(spark, sf_dir, "pages"), url_filter.rule_table(spark, SITE_RULES))


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes out every conversation once for each participant."""
    return chat.rotate_perspectives(read_table(spark, sf_dir, "conversations"))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> bytes:
    """The content of a tokenizer's file in ``tokenizer_dir``, or else in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_store_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents to a token store and reads back where each lies, with a checksum of its ids."""
    tokenizer = tokenizer_file("word_bpe_49k.json").decode()
    store = token_store.write_token_store(read_table(spark, sf_dir, "documents"), new_output_dir(spark, "token_store"), tokenizer, end_id=1)
    return token_store.read_token_store(store).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encodes every document by byte pairs, decodes the ids, and returns digests of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = bpe.decode_ids(bpe.encode_texts(read_table(spark, sf_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Removes the passages that an earlier document has, and returns a digest of the words kept."""
    kept = substrings.remove_repeats(read_table(spark, sf_dir, "documents"))
    return kept.select("row.doc_id", "n_words", "n_removed", F.sha2(F.array_join(words(F.col("text")), " "), 256).alias("kept_sha256"))


def model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores every document by a model of four fifths of them; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return ppm.score_documents(read_table(spark, sf_dir, "documents"), held_out)


def near_copy_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gives every document the class of its copies and near copies."""
    return near_copies.near_copies(read_table(spark, sf_dir, "documents"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Finds the benchmark items that documents hold."""
    return benchmark_leaks.find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extracts the main text of every page."""
    return main_text.extract_text(read_table(spark, sf_dir, "pages"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packs all documents into sequences that each have the whole table's mixture of sources, and returns where each piece lies."""
    pieces = packing.pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json").decode(), end_id=2)
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "source")
