"""Store changes, coverage laws and versioned writes on made-up rows."""

import os

import pytest

from pyspark.sql import functions as F

from timecover.operators import coverage as C
from timecover.operators import analysis as A
from timecover.operators.analysis import greedy_siting
from timecover.sources.routes import read_route_text, valid_routes


def _routes(spark):
    rows = [(1, "LINESTRING (1 1, 5 5)", 100.0), (2, "LINESTRING (1 1, 6 6)", 300.0),
            (3, "LINESTRING (2 2, 6 6)", 200.0), (4, "LINESTRING (2 2, 5 5)", 150.0),
            (5, "LINESTRING (3 3, 7 7)", 50.0), (6, "LINESTRING (3 3, 7 7)", float("nan")),
            (7, "LINESTRING (1 1, 7 7)", None), (8, "LINESTRING (2 2, 7 7)", -1.0)]
    df = spark.createDataFrame([(i, w, s, None) for i, w, s in rows],
                               "route_id bigint, wkt string, seconds double, loaded_at timestamp")
    return valid_routes(df)


def _map(df):
    return {(r.request_id, r.x_u, r.y_u): r.seconds for r in df.collect()}


def test_coverage_laws(spark):
    routes = _routes(spark)
    pts = lambda ps: spark.createDataFrame([(1, i + 1, x * 1000000, y * 1000000) for i, (x, y) in enumerate(ps)],
                                           "request_id bigint, pos int, x_u bigint, y_u bigint")
    a, b = [(1, 1)], [(2, 2), (3, 3)]
    ma, mb, mab = _map(C.coverage_map(pts(a), routes)), _map(C.coverage_map(pts(b), routes)), \
        _map(C.coverage_map(pts(a + b), routes))
    keys = set(ma) | set(mb)
    assert set(mab) == keys
    assert all(mab[k] == min(v for v in (ma.get(k), mb.get(k)) if v is not None) for k in keys)
    assert all(mab[k] <= ma[k] for k in ma)
    # repeating a point changes nothing; invalid routes (NaN, null, negative) never count
    assert _map(C.coverage_map(pts(a + a), routes)) == ma
    assert mab[(1, 7000000, 7000000)] == 50.0


def test_sweep_ends_at_full_map(spark):
    routes = _routes(spark)
    p = spark.createDataFrame([(1, 1, 2000000, 2000000), (1, 2, 1000000, 1000000), (1, 3, 2000000, 2000000),
                               (1, 4, 3000000, 3000000)], "request_id bigint, pos int, x_u bigint, y_u bigint")
    sweep = C.coverage_sweep(p, routes).collect()
    full = _map(C.coverage_map(p, routes))
    last = {(r.request_id, r.x_u, r.y_u): r.seconds for r in sweep if r.k == 4}
    assert last == full
    by_end = {}
    for r in sorted(sweep, key=lambda r: r.k):
        by_end.setdefault((r.x_u, r.y_u), []).append((r.k, r.seconds))
    for seq in by_end.values():
        ks = [k for k, _ in seq]
        assert ks == list(range(ks[0], 5))
        assert all(seq[i][1] >= seq[i + 1][1] for i in range(len(seq) - 1))
    assert by_end[(5000000, 5000000)] == [(1, 150.0), (2, 100.0), (3, 100.0), (4, 100.0)]


def test_greedy_siting_matches_python(spark):
    covers = {(1, 10): {1, 2, 3}, (1, 11): {3, 4}, (1, 12): {1, 2, 3, 4}, (1, 13): set(), (2, 20): {7}}
    rows = [(a, s, p, 0) for (a, s), ps in covers.items() for p in ps]
    cv = spark.createDataFrame(rows, "area_id bigint, station_id bigint, x_u bigint, y_u bigint")
    st = spark.createDataFrame([(a, s) for a, s in covers], "area_id bigint, station_id bigint")
    got = [(r.area_id, r.step, r.station_id, r.gain, r.covered)
           for r in greedy_siting(st, cv, 3).orderBy("area_id", "step").collect()]
    assert got == [(1, 1, 12, 4, 4), (1, 2, 10, 0, 4), (1, 3, 11, 0, 4), (2, 1, 20, 1, 1)]


def test_request_against_area_stations(spark):
    routes = _routes(spark)
    u = 1000000
    reg = spark.createDataFrame([(1, v * u, v * u) for v in (5, 6, 7, 8, 9)], "area_id bigint, x_u bigint, y_u bigint")
    stations = spark.createDataFrame([(10, 1, 2 * u, 2 * u)], "station_id bigint, area_id bigint, x_u bigint, y_u bigint")
    best = A.area_best(reg, A.station_point_times(stations, routes, reg))
    requests = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 2)], "request_id bigint, area_id bigint")
    pts = spark.createDataFrame([(1, 1, u, u), (1, 2, 3 * u, 3 * u), (2, 1, 2 * u, 2 * u)],
                                "request_id bigint, pos int, x_u bigint, y_u bigint")
    got = {(r.request_id, r.x_u // u): (r.seconds, r.area_seconds, r.change)
           for r in A.compare_with_area(requests, C.coverage_map(pts, routes), best).collect()}
    # request 3 has no points; request 4's area has no grid; points 8 and 9 are reached by neither side
    assert got == {(1, 5): (100.0, 150.0, "faster"), (1, 6): (300.0, 200.0, "slower"), (1, 7): (50.0, None, "gained"),
                   (2, 5): (150.0, 150.0, "same"), (2, 6): (200.0, 200.0, "same"),
                   (3, 5): (None, 150.0, "lost"), (3, 6): (None, 200.0, "lost")}


def _text_store(folder, text):
    os.makedirs(folder)
    with open(os.path.join(folder, "part-00000.txt"), "w") as f:
        f.write(text)
    return folder


def test_route_text_store(spark, scratch):
    assert read_route_text(spark, os.path.join(scratch, "never-written")).count() == 0
    good = _text_store(os.path.join(scratch, "good"), "LINESTRING (1 1, 5 5)\t100\nLINESTRING (2 2, 6 6)\t200.5\n")
    assert sorted(tuple(r) for r in read_route_text(spark, good).collect()) == [
        ("LINESTRING (1 1, 5 5)", 100.0), ("LINESTRING (2 2, 6 6)", 200.5)]
    # a damaged line, made up for the test
    bad = _text_store(os.path.join(scratch, "bad"), "LINESTRING (1 1, 5 5)\t100\nLINESTRIN (2 2, 6\t200\n")
    with pytest.raises(Exception, match="not a LINESTRING"):
        read_route_text(spark, bad).collect()
    assert read_route_text(spark, bad, strict=False).count() == 2
