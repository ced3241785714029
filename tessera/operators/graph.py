"""Breadth-first search over an edge table ``(src, dst, move)``.

Each level joins the frontier with the edges, takes one row per state reached
(combined map-side, so a hub that many states lead to costs one partial row per
task), and only then drops the states seen before.  Each level is written once,
as a Parquet table in the shared folder, where the few labels that paths consist
of take little room; a lost executor's work restarts from the last one.

The edges stay dealt out by their source, and the states seen by state, so a
level moves only the states around its frontier.  Newly seen states are added
to these every few levels.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import new_output_dir

#: Levels after which the states seen since are stored with the others.
MERGE_LEVELS = 8


def _dealt_out(df: DataFrame, key: str) -> DataFrame:
    """``df`` stored on the executors by ``key``: joins on it leave these rows where they are."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stored = df.repartition(partitions, key).persist(StorageLevel.DISK_ONLY)
    stored.count()  # only a frame that is stored already tells joins how it is dealt out
    return stored


def expand_frontier(moves: DataFrame, frontier: DataFrame, visited: DataFrame) -> DataFrame:
    """``(state, move)``: states one move from ``frontier`` not in ``visited``,
    with the least label among the moves reaching them."""
    step = moves.join(frontier.select(F.col("state").alias("src")), "src", "left_semi")
    reached = step.groupBy(F.col("dst").alias("state")).agg(F.min("move").alias("move"))
    return reached.join(visited.select("state"), "state", "left_anti")


def _search(moves: DataFrame, start: int, with_paths: bool) -> DataFrame:
    spark = moves.sparkSession
    edges = _dealt_out(moves.select("src", "dst", *(["move"] if with_paths else [])).distinct(), "src")
    first, schema = ((start, 0, []), "state bigint, hops int, path array<string>") if with_paths else ((start, 0), "state bigint, hops int")
    root = new_output_dir(spark, "graph_search")
    levels = lambda since, end: spark.read.schema(schema).parquet(*[f"{root}/{hops}" for hops in range(since, end)])
    spark.createDataFrame([first], schema).coalesce(1).write.parquet(f"{root}/0")
    since, known = 0, None
    for hops in count(1):  # every level adds states, so the search ends
        # A stored path is much smaller than one in memory, so its size on disk mustn't decide on a broadcast.
        frontier = levels(hops - 1, hops).drop("hops").withColumnRenamed("state", "src").hint("shuffle_hash")
        step = edges.join(frontier, "src").groupBy(F.col("dst").alias("state"))
        best = [F.min(F.concat("path", F.array("move"))).alias("path")] if with_paths else []
        reached = step.agg(F.lit(hops).alias("hops"), *best)
        for seen in ([levels(since, hops)] if since < hops else []) + ([known] if known else []):
            reached = reached.join(seen.select("state"), "state", "left_anti")
        reached.write.parquet(f"{root}/{hops}")
        if levels(hops, hops + 1).isEmpty():
            break
        if hops % MERGE_LEVELS == 0:
            older, since = known, hops + 1
            known = _dealt_out(levels(0, since).select("state"), "state")
            if older:
                older.unpersist()
    for stored in [edges] + ([known] if known else []):
        stored.unpersist()
    return levels(0, hops)


def reachable_states(moves: DataFrame, start: int) -> DataFrame:
    """``(state, hops)`` for every state reachable from ``start``."""
    return _search(moves, start, with_paths=False)


def shortest_paths(moves: DataFrame, start: int) -> DataFrame:
    """``(state, hops, path)``: the least label list among shortest paths.

    Among paths of equal length the least list extends the least list of a
    predecessor, so each level keeps one path per state: the ``min`` over
    ``parent_path + [move]``.
    """
    return _search(moves, start, with_paths=True)
