"""Spatial joins against brute force on made-up geometry."""

import math
import random

from pyspark.sql import functions as F

from timecover.operators import spatial as SP


def _seg_dist2(a, b):
    def pt_seg(p, s):
        (x1, y1), (x2, y2) = s
        vx, vy = x2 - x1, y2 - y1
        L = vx * vx + vy * vy
        if L == 0:
            return (p[0] - x1) ** 2 + (p[1] - y1) ** 2
        t = max(0.0, min(1.0, ((p[0] - x1) * vx + (p[1] - y1) * vy) / L))
        return (p[0] - x1 - t * vx) ** 2 + (p[1] - y1 - t * vy) ** 2

    def orient(p, q, r):
        return (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])
    d1, d2, d3, d4 = orient(*a, b[0]), orient(*a, b[1]), orient(*b, a[0]), orient(*b, a[1])
    if d1 * d2 < 0 and d3 * d4 < 0:
        return 0.0
    return min(pt_seg(a[0], b), pt_seg(a[1], b), pt_seg(b[0], a), pt_seg(b[1], a))


def _lines_df(spark, lines, key):
    rows = [(i, [{"x_u": x, "y_u": y} for x, y in pts]) for i, pts in lines.items()]
    return spark.createDataFrame(rows, f"{key} bigint, pts array<struct<x_u:bigint,y_u:bigint>>")


def _near(spark, routes, roads, cell=SP.CELL_U):
    r = SP.segments(_lines_df(spark, routes, "route_id"), ["route_id"])
    q = SP.segments(_lines_df(spark, roads, "change_id"), ["change_id"])
    return {(x.change_id, x.route_id) for x in SP.near_pairs(r, q, cell=cell).collect()}


def test_reach_boundary(spark):
    routes = {1: [(0, 0), (1000, 0)], 2: [(0, 21), (1000, 21)], 3: [(500, -500), (500, 500)],
              4: [(1020, 0), (2000, 0)], 5: [(1021, 0), (2000, 0)], 6: [(300, 20), (300, 20)]}
    roads = {10: [(0, 0), (1000, 0)]}
    # 20 away is near, 21 is not; crossing and touching count; a zero-length segment is a point
    assert _near(spark, routes, {10: [(0, 20), (1000, 20)]}) == {(10, 1), (10, 2), (10, 3), (10, 6)}
    assert _near(spark, routes, roads) == {(10, 1), (10, 3), (10, 4), (10, 6)}


def test_near_pairs_matches_brute_force(spark):
    rnd = random.Random(3)

    def walk(n, step):
        x, y = rnd.randint(0, 200000), rnd.randint(0, 200000)
        pts = [(x, y)]
        for _ in range(n - 1):
            x += rnd.randint(-step, step)
            y += rnd.randint(-step, step)
            pts.append((x, y))
        return pts
    routes = {i: walk(rnd.randint(2, 12), 30000) for i in range(150)}
    roads = {1000 + i: walk(rnd.randint(2, 5), 3000) for i in range(60)}
    # a crowded spot: many routes through one cell
    for i in range(150, 190):
        routes[i] = [(100000, 100000), (100000 + rnd.randint(-5000, 5000), 100000 + rnd.randint(-5000, 5000))]
    roads[2000] = [(99990, 99990), (100010, 100010)]
    want = set()
    for ci, c in roads.items():
        for ri, r in routes.items():
            if any(_seg_dist2((r[i], r[i + 1]), (c[j], c[j + 1])) <= 400
                   for i in range(len(r) - 1) for j in range(len(c) - 1)):
                want.add((ci, ri))
    assert _near(spark, routes, roads) == want
    assert _near(spark, routes, roads, cell=3000) == want


def test_inside_polygon_edges(spark):
    # concave outline (a "U"), a point on an edge and one on a vertex
    poly = [(0, 0), (30, 0), (30, 30), (20, 30), (20, 10), (10, 10), (10, 30), (0, 30)]
    edges = [(7, *poly[i], *poly[(i + 1) % len(poly)]) for i in range(len(poly))]
    e = spark.createDataFrame(edges, "area_id bigint, x1 bigint, y1 bigint, x2 bigint, y2 bigint")
    pts = [(7, 5, 5), (7, 15, 20), (7, 25, 20), (7, 0, 15), (7, 10, 10), (7, 15, 5), (7, 31, 5), (8, 5, 5),
           (7, 15, 10), (7, 20, 30)]
    p = spark.createDataFrame(pts, "area_id bigint, x_u bigint, y_u bigint")
    got = {(r.x_u, r.y_u) for r in SP.inside_polygons(p, e, band=7).collect()}
    assert got == {(5, 5), (25, 20), (15, 5)}


def test_nearest_matches_brute_force(spark):
    rnd = random.Random(11)
    nodes = [(i, rnd.randint(0, 100000), rnd.randint(0, 100000)) for i in range(1, 400)]
    nodes += [(1000, 500000, 500000), (999, 500000, 500000)]  # equal positions: smaller id wins
    stations = [(i, rnd.randint(0, 100000), rnd.randint(0, 100000)) for i in range(50)]
    stations += [(77, 500003, 500004), (78, 3000000, 3000000)]  # one far from everything
    n = spark.createDataFrame(nodes, "node_id bigint, x_u bigint, y_u bigint")
    s = spark.createDataFrame(stations, "station_id bigint, x_u bigint, y_u bigint")
    got = {r.station_id: (r.node_id, r.d2) for r in SP.nearest(s, n).collect()}
    for sid, x, y in stations:
        best = min(((nx - x) ** 2 + (ny - y) ** 2, nid) for nid, nx, ny in nodes)
        assert got[sid] == (best[1], best[0]), sid
    assert len(got) == len(stations)
    assert math.isfinite(got[78][1])


def test_a_diagonal_takes_the_cells_along_its_length(spark):
    line = spark.createDataFrame([(1, 5, 5, 1_999_995, 1_999_000)], "route_id long, x1_u long, y1_u long, x2_u long, y2_u long")
    assert 100 <= SP.route_cells(line).count() <= 200


def test_join_on_cells_leaves_the_exact_distance_to_the_few_likely_pairs(spark):
    r = SP.segments(_lines_df(spark, {1: [(0, 0), (900000, 900)], 2: [(0, 50), (900000, 950)]}, "route_id"), ["route_id"])
    q = SP.segments(_lines_df(spark, {7: [(500000, 490), (500010, 490)], 8: [(-50, -9), (-1, -9)]}, "change_id"), ["change_id"])
    near = SP.near_pairs(r, q)
    joins = [line for line in near._jdf.queryExecution().executedPlan().toString().splitlines() if "BroadcastHashJoin" in line]
    assert len(joins) == 1 and "CASE WHEN" not in joins[0]
    assert sorted(map(tuple, near.collect())) == [(7, 1), (8, 1)]
