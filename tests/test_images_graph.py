"""Image unpacking and blur; breadth-first state search."""

from __future__ import annotations

from collections import deque

import pytest

from tessera.operators import graph, images
from tessera.plans import graph as graph_plans
from tessera.plans import images as plans
from tessera.sources.images import unpack_pixels
from tests.oracle import assert_same

RASTER = "image_id string, x int, y int, r int, g int, b int, a int"


def _raster(spark, rows_of_values):
    rows = [("i", x, y, v, v, v, v) for y, row in enumerate(rows_of_values) for x, v in enumerate(row)]
    return spark.createDataFrame(rows, RASTER)


def _grid(df):
    cells = {(r.x, r.y): r.r for r in df.collect()}
    h = max(y for _, y in cells) + 1
    w = max(x for x, _ in cells) + 1
    return [[cells[(x, y)] for x in range(w)] for y in range(h)]


def test_blur_cases(spark):
    img = _raster(spark, [[0, 1, 2], [3, 4, 5], [6, 7, 8]])
    assert _grid(images.box_blur(img, 0)) == [[0, 1, 2], [3, 4, 5], [6, 7, 8]]
    assert _grid(images.box_blur(img, 1))[:2] == [[2, 2, 3], [3, 4, 4]]
    tall = _raster(spark, [[0, 1, 2], [3, 4, 5], [6, 7, 8], [50, 11, 16]])
    assert _grid(images.box_blur(tall, 1))[2][1] == 12
    wide = _raster(spark, [[0, 1, 2, 9], [3, 4, 5, 10], [6, 7, 8, 11]])
    assert _grid(images.box_blur(wide, 2)) == [[4, 5, 5, 6]] * 3


def test_unpack_and_quarantine(spark):
    rows = [("ok", 0, 0, -16777216 | (10 << 16) | (20 << 8) | 30), ("ok", 1, 0, 0x7F010203),
            ("hole", 0, 0, 1), ("hole", 1, 1, 1)]
    checked = unpack_pixels(spark.createDataFrame(rows, "image_id string, x int, y int, argb int"), hot_rows=1)
    got = {(r.x, r.y): (r.r, r.g, r.b, r.a) for r in checked.valid.collect()}
    assert got == {(0, 0): (10, 20, 30, 255), (1, 0): (1, 2, 3, 127)}
    assert {r.image_id for r in checked.rejected.collect()} == {"hole"}


def _bfs(edges, start):
    adj = {}
    for s, d, m in edges:
        adj.setdefault(s, []).append((d, m))
    best = {start: []}
    q = deque([start])
    while q:
        u = q.popleft()
        for v, m in adj.get(u, []):
            cand = best[u] + [m]
            if v not in best:
                best[v] = cand
                q.append(v)
            elif len(best[v]) == len(cand) and cand < best[v]:
                best[v] = cand
    # second pass fixes lexicographic minima level by level
    levels = {}
    for s, p in best.items():
        levels.setdefault(len(p), []).append(s)
    path = {start: []}
    for h in sorted(levels)[1:]:
        for v in levels[h]:
            path[v] = min(path[u] + [m] for u, outs in adj.items() if u in path and len(path[u]) == h - 1
                          for d, m in outs if d == v)
    return path


def test_search_matches_brute_force(spark):
    edges = [(0, 1, "Up"), (0, 2, "Down"), (1, 3, "Left"), (2, 3, "Down"), (3, 0, "Up"),
             (3, 3, "Left"), (1, 3, "Left"), (4, 0, "Right"), (2, 5, "Up"), (5, 6, "Right"), (1, 6, "Down")]
    moves = spark.createDataFrame(edges, "src bigint, dst bigint, move string")
    want = _bfs(edges, 0)
    got = {r.state: (r.hops, list(r.path)) for r in graph.shortest_paths(moves, 0).collect()}
    assert got == {s: (len(p), p) for s, p in want.items()}
    hops = {r.state: r.hops for r in graph.reachable_states(moves, 0).collect()}
    assert hops == {s: len(p) for s, p in want.items()}
    assert 4 not in hops


def test_search_on_table(spark, sf_small):
    moves = spark.read.parquet(f"{sf_small}/moves.parquet")
    edges = [(r.src, r.dst, r.move) for r in moves.collect()]
    want = _bfs(edges, 0)
    got = {r.state: (r.hops, list(r.path)) for r in graph_plans.shortest_paths(spark, sf_small).collect()}
    assert got == {s: (len(p), p) for s, p in want.items()}


@pytest.mark.parametrize("job, sql", [
    (plans.read_image_pixels, plans.READ_IMAGE_PIXELS_SQL),
    (plans.box_blur, plans.BOX_BLUR_SQL),
    (graph_plans.expand_frontier, graph_plans.EXPAND_FRONTIER_SQL),
    (graph_plans.reachable_states, graph_plans.REACHABLE_STATES_SQL),
])
@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_against_sql(spark, request, where, job, sql):
    tables = request.getfixturevalue(where)
    assert_same(job(spark, tables), sql, tables)


def test_stored_edges_stay_in_place(spark, capsys):
    """Joining the stored edges with a frontier moves the frontier only."""
    from tessera.operators.graph import _dealt_out
    edges = _dealt_out(spark.range(50).selectExpr("id AS src", "id + 1 AS dst"), "src")
    edges.join(spark.range(9).withColumnRenamed("id", "src").hint("merge"), "src").explain()
    edges.unpersist()
    assert capsys.readouterr().out.count("ENSURE_REQUIREMENTS") == 1


def test_search_stores_each_state_once(spark):
    """Long paths over few labels are written once, in a compressed form."""
    from os.path import getsize
    from urllib.parse import urlparse
    moves = spark.range(20).selectExpr("id AS src", "explode(sequence(id * 1000 + 1, id * 1000 + 1000)) AS dst", "'a rather long label' AS move")
    chain = spark.range(10).selectExpr("-id AS src", "-id - 1 AS dst", "'a rather long label' AS move")
    found = graph.shortest_paths(chain.unionByName(moves.selectExpr("src - 10 AS src", "dst", "move")), 0)
    files = found.inputFiles()
    assert spark.read.parquet(*files).count() == found.count() == 20_011
    assert sum(getsize(urlparse(f).path) for f in files) < 200_000  # over a megabyte of labels
