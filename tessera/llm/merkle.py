"""A Merkle manifest of a data set: one digest for all rows, and a short proof for each.

Each row's digest is a leaf.  The leaves of a part of the data set (say, a
language) stand in order; every two neighbours are hashed to their parent until
one node is left, and the parts' last nodes are joined to one root likewise.

A parent keeps a copy of its hash state from before each child.  So a changed
child is checked from there on: only it and the children to its right are
hashed again, never what stands before it.

Trees are built in blocks of neighbours, the nodes above them in blocks again,
so no task holds more than a block and one path to the root.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import new_output_dir, write_table

#: Children of a parent.
CHILDREN = 2
#: The levels of a block.
LEVELS = 10

_PROOF = "array<struct<before:string,after:string>>"


class Slot(NamedTuple):
    """A child's place in its parent: the digests beside it, and the parent's hash state from before it."""

    before: str
    state: object
    after: str

    @classmethod
    def of(cls, before: str, after: str) -> Slot:
        return cls(before, sha256(before.encode()), after)

    def parent(self, child: str) -> str:
        """The parent's digest with ``child`` in this place."""
        state = self.state.copy()
        state.update((child + self.after).encode())
        return state.hexdigest()


def build(nodes: list[str], size: int, height: int) -> tuple[str, list[list[Slot]]]:
    """The top node over neighbouring ``nodes``, and for each level the slots of its nodes.

    They are a block of a tree with ``size`` nodes.  A block has ``height``
    levels, but the only block of a tree ends with one node.
    """
    levels: list[list[Slot]] = []
    while len(nodes) > 1 if size <= CHILDREN**height else len(levels) < height:
        slots, parents = [], []
        for k in range(0, len(nodes), CHILDREN):
            run, state = nodes[k : k + CHILDREN], sha256()
            for i, child in enumerate(run):
                slots.append(Slot("".join(run[:i]), state.copy(), "".join(run[i + 1 :])))
                state.update(child.encode())
            parents.append(state.hexdigest())
        levels.append(slots)
        nodes = parents
    return nodes[0], levels


def leaf(*values: Column) -> Column:
    """The digest of a row: each value by its number of bytes and its text, ``-`` for null."""
    as_text = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in as_text]), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their place ``at`` in their ``tree``, from 0 in the given order, and the tree's ``size``.

    Rows are sorted over many tasks, so that a tree can hold most of them.
    """
    spark = rows.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(n, "tree", *order).sortWithinPartitions("tree", *order).withColumn("place", F.monotonically_increasing_id())
    ordered = write_table(ordered, new_output_dir(spark, "ordered_leaves"))
    task = F.shiftright("place", 33)
    runs = ordered.groupBy(F.col("tree").alias("of"), task.alias("task")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("of")
    earlier = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("of", "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    runs = write_table(runs, new_output_dir(spark, "leaf_runs"))  # so that Spark knows its size
    joined = ordered.join(runs, F.col("tree").eqNullSafe(F.col("of")) & (task == F.col("task")))
    return joined.select(*rows.columns, (F.col("place") + F.col("shift")).alias("at"), "size")


def _tops(batches: Iterator[pa.RecordBatch], height: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["size"].to_pylist()
        tops = [build([node["node"] for node in nodes.as_py()], size, height)[0] for nodes, size in zip(batch["nodes"], sizes)]
        yield pa.RecordBatch.from_arrays([batch["tree"], batch["block"], pa.array([-(-size // CHILDREN**height) for size in sizes], pa.int64()), pa.array(tops, pa.string())],
                                         ["tree", "at", "size", "node"])


def _climb(nodes: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """Builds the trees over ``nodes`` (``tree``, ``at``, ``size``, ``id``, ``node``, ``claim``).

    Returns the blocks of each height, lowest first, and each tree's last node.
    """
    store = lambda df, name: write_table(df, new_output_dir(nodes.sparkSession, name))
    heights = []
    while True:
        blocks = nodes.groupBy("tree", "size", F.floor(F.col("at") / CHILDREN**height).alias("block"))
        heights.append(store(blocks.agg(F.array_sort(F.collect_list(F.struct("at", "id", "node", "claim"))).alias("nodes")), "tree_blocks"))
        tops = store(heights[-1].mapInArrow(partial(_tops, height=height), "tree string, at long, size long, node string"), "tree_tops")
        if tops.where("size > 1").isEmpty():
            return heights, tops.select("tree", "node")
        nodes = tops.select("*", F.lit(None).cast("long").alias("id"), F.col("node").alias("claim"))


def _paths(batches: Iterator[pa.RecordBatch], height: int) -> Iterator[pa.RecordBatch]:
    """For each node of a block its proof up to the root, and where its claim leads."""
    for batch in batches:
        for k, row in enumerate(batch.select(["size", "nodes", "above"]).to_pylist()):
            nodes, above = row["nodes"], [Slot.of(**step) for step in row["above"]]
            levels = build([node["node"] for node in nodes], row["size"], height)[1]
            steps, ends, folded = [], [0], []
            for i, node in enumerate(nodes):
                path = [*(slots[i // CHILDREN**level] for level, slots in enumerate(levels)), *above]
                digest = node["claim"]
                for slot in path:
                    digest = slot.parent(digest)
                steps += path
                ends.append(len(steps))
                folded.append(digest)
            beside = pa.StructArray.from_arrays([pa.array([s.before for s in steps], pa.string()), pa.array([s.after for s in steps], pa.string())], ["before", "after"])
            same = pa.array([k] * len(nodes))
            yield pa.RecordBatch.from_arrays([
                batch["tree"].take(same), *(pa.array([node[c] for node in nodes], kind) for c, kind in (("at", pa.int64()), ("id", pa.int64()), ("node", pa.string()))),
                batch["subroot"].take(same), batch["root"].take(same), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), beside), pa.array(folded)],
                ["tree", "at", "id", "node", "subroot", "root", "proof", "folded"])


def _descend(heights: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """The proofs of all nodes, given those of the trees' last nodes: ``tree``, ``at``, ``subroot``, ``root`` and ``proof``."""
    for blocks in reversed(heights):
        over = above.select(F.col("tree").alias("of"), "at", "subroot", "root", F.col("proof").alias("above"))
        joined = blocks.join(over, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
        above = joined.select("tree", "size", "nodes", "subroot", "root", "above").mapInArrow(
            partial(_paths, height=height), f"tree string, at long, id long, node string, subroot string, root string, proof {_PROOF}, folded string")
    return above


def verify_copy(docs: DataFrame, fields: list[str], part: str, received: Mapping[str, Column], height: int = LEVELS) -> DataFrame:
    """Builds the manifest of ``docs`` and checks a copy of them against it.

    The leaves are the digests of ``fields``, in ascending order of ``doc_id``
    within each value of ``part`` (null first; equal ids by their digests).
    ``received`` has the fields that may differ in the copy.  One row per input
    row: ``doc_id``, ``leaf``, ``subroot`` (the part's last node), ``root``,
    ``proof`` (the digests ``before`` and ``after`` the path on each level) and
    ``folded_root``, where the copy's leaf leads.  The copy's row is right if
    that is ``root``.  An empty table has no root and gives no rows.  ``height``
    is the number of levels that one task builds at a time.
    """
    spark = docs.sparkSession
    own = [F.col(f"`{c}`") for c in fields]
    leaves = docs.select(F.col(f"`{part}`").cast("string").alias("tree"), F.col("doc_id").alias("id"), leaf(*own).alias("node"),
                         leaf(*[received.get(c, value) for c, value in zip(fields, own)]).alias("claim"))
    heights, subroots = _climb(_numbered(write_table(leaves, new_output_dir(spark, "leaves")), "id", "node", "claim"), height)

    # The parts' last nodes are the leaves of one more tree.
    parts = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.lit(None).cast("long").alias("id"), "node", F.col("node").alias("claim"))
    parts = write_table(_numbered(parts, "name"), new_output_dir(spark, "parts"))
    upper, root = _climb(parts, height)
    none = F.array().cast(_PROOF).alias("proof")
    proven = _descend(upper, root.select("tree", F.lit(0).cast("long").alias("at"), F.lit("").alias("subroot"), F.col("node").alias("root"), none), height)
    tops = proven.join(parts.select("at", "name"), "at").select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), F.col("node").alias("subroot"), "root", "proof")
    tops = write_table(tops, new_output_dir(spark, "part_proofs"))
    return _descend(heights, tops, height).select(F.col("id").alias("doc_id"), F.col("node").alias("leaf"), "subroot", "root", "proof", F.col("folded").alias("folded_root"))
