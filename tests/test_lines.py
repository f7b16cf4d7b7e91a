"""Line jobs against plain searches through all points, chains and pairs, on made-up lines."""

import itertools
import math
import os
import random
from datetime import datetime

import pytest

from timecover.operators import lines as L
from timecover.operators import outline as OL
from timecover.plans import store_jobs as sto

LINES = "route_id long, pts array<struct<x_u:bigint,y_u:bigint>>"


def made_up(seed, n, size, most=9):
    rng = random.Random(seed)
    return [(i, [(rng.randint(0, size), rng.randint(0, size)) for _ in range(rng.randint(2, most))]) for i in range(n)]


def gap(p, a, b):
    vx, vy, wx, wy = b[0] - a[0], b[1] - a[1], p[0] - a[0], p[1] - a[1]
    length2, t = vx * vx + vy * vy, wx * vx + wy * vy
    if length2 == 0 or t <= 0 or t >= length2:
        return math.dist(p, a if t <= 0 else b)
    return abs(vx * wy - vy * wx) / math.sqrt(length2)


def simplify(pts, error):
    far = [gap(p, pts[0], pts[-1]) for p in pts[1:-1]]
    if not far or max(far) <= error:
        return [pts[0], pts[-1]]
    k = 1 + far.index(max(far))
    return simplify(pts[:k + 1], error)[:-1] + simplify(pts[k:], error)


@pytest.mark.parametrize("error", [0, 1, 3])
def test_simplified_lines(spark, error):
    rows = made_up(error, 150, 9, most=25)
    got = L.simplified(spark.createDataFrame(rows, LINES), error).collect()
    assert {r.route_id: [tuple(p) for p in r.pts] for r in got} == {i: simplify(pts, error) for i, pts in rows}


def walk(a, b):
    """Discrete Fréchet distance by its definition: the best of all steps back from the two ends."""
    here = math.dist(a[-1], b[-1])
    steps = [(a[:-1], b), (a, b[:-1]), (a[:-1], b[:-1])]
    return max(here, min((walk(x, y) for x, y in steps if x and y), default=0))


def test_lines_that_go_the_same_way(spark):
    rng = random.Random(4)
    rows = made_up(7, 40, 60, most=5)
    rows += [(i + 100, [(x + rng.randint(-9, 9), y + rng.randint(-9, 9)) for x, y in pts for _ in range(rng.randint(1, 2))][:7]) for i, pts in rows]
    got = L.same_way(spark.createDataFrame(rows, LINES), 20)
    want = {(i, j, round(walk(a, b), 6)) for (i, a), (j, b) in itertools.combinations(rows, 2)}
    want = {w for w in want if w[2] <= 20}
    assert len(want) > 20 and {(r.route_a, r.route_b, round(r.distance, 6)) for r in got.collect()} == want


def test_outlines_hold_every_point(spark):
    rng = random.Random(8)
    points = [(key, rng.randint(0, size), rng.randint(0, size)) for key, size in ((1, 5), (2, 1000), (3, 1)) for _ in range(60)]
    points += [(4, 7, 7)] * 3 + [(5, i, 2 * i) for i in range(9)]
    rows = spark.createDataFrame(points, "key long, x_u long, y_u long").repartition(7)
    found = {}
    for r in sorted(OL.outlines(rows, ["key"]).collect()):
        found.setdefault(r.key, []).append((r.x_u, r.y_u))
    for key, corners in found.items():
        own = {(x, y) for k, x, y in points if k == key}
        assert corners[0] == min(own) and set(corners) <= own
        turn = lambda a, b, p: (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])
        for a, b, c in zip(corners, corners[1:] + corners[:1], corners[2:] + corners[:2]):
            assert all(turn(a, b, p) >= 0 for p in own) and (len(corners) < 3 or turn(a, b, c) > 0)
    assert found[4] == [(7, 7)] and found[5] == [(0, 0), (8, 16)]


def test_store_layout_lets_maps_skip_files(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.1")
    files = sto.route_store_layout(spark, data_dir, rows_per_file=400, dest=scratch).collect()
    routes = sorted(map(tuple, sto.usable_routes(spark, data_dir).select("sx_u", "sy_u", "ex_u", "ey_u").collect()))
    assert sum(f.rows for f in files) == len(routes)
    size = -(-len(routes) // len(files))
    by_start = [routes[k:k + size] for k in range(0, len(routes), size)]
    plain = [(min(r[2] for r in p), max(r[2] for r in p)) for p in by_start]
    xs = sorted({r[2] for r in routes})  # areas lie apart from west to east
    edges = [0] + [k + 1 for k, (a, b) in enumerate(zip(xs, xs[1:])) if b - a > 200_000] + [len(xs)]
    areas = [(xs[a], xs[b - 1]) for a, b in zip(edges, edges[1:])]
    assert len(areas) > 5
    meet = lambda spans: sum(low <= x2 and high >= x1 for x1, x2 in areas for low, high in spans)
    assert meet([(f.ex_u_min, f.ex_u_max) for f in files]) < meet(plain)
    starts = {r[:2] for r in routes}
    read = sum(f.sx_u_min <= x <= f.sx_u_max and f.sy_u_min <= y <= f.sy_u_max for x, y in starts for f in files)
    assert read < 0.1 * len(starts) * len(files)
