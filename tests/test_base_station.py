"""Questions about request maps when one base station starts routes into every area."""

import datetime
import json
import os
import re
from collections import Counter

import pytest

from timecover.operators import coverage as C
from timecover.schema import TABLES

AREAS, ENDS = 40, 25
BASE = (0, 0)


@pytest.fixture(scope="module")
def store(spark):
    """Made-up routes: the base reaches every end of every area, a station in each area some of its own ends."""
    ends = {a: [(1000 * a + k, k) for k in range(ENDS)] for a in range(AREAS)}
    routes = [(*BASE, *e, 100.0 * (e[1] % 15)) for own in ends.values() for e in own]
    routes += [(*BASE, *ends[0][0], 5000.0)]
    routes += [(-1, a, *e, 600.0) for a, own in ends.items() for e in own[:10]] + [(-1, a, -5, a, 7.0) for a in range(AREAS)]
    points = [(a, *p) for a in range(AREAS) for p in (BASE, (-1, a), (-1, a), (-9, -9))] + [(AREAS, -1, 3), (AREAS + 1, -9, -9)]
    requests = [(r, r % AREAS) for r in range(AREAS + 2)]
    wanted = [(a, *e) for a, own in ends.items() for e in own + [(-7, a)]]
    maps: dict = {}
    for r, *p in set(points):
        for *s, x, y, seconds in routes:
            if s == p:
                times = maps.setdefault((r, x, y), {})
                times[tuple(p)] = min(seconds, times.get(tuple(p), seconds))
    return (spark.createDataFrame(points, "request_id long, x_u long, y_u long"),
            spark.createDataFrame(routes, "sx_u long, sy_u long, ex_u long, ey_u long, seconds double"),
            spark.createDataFrame(requests, "request_id long, area_id long"),
            spark.createDataFrame(wanted, "area_id long, x_u long, y_u long"), maps, dict(requests), set(wanted))


def test_only_contested_ends_are_kept_per_request(store):
    points, routes, *_ = store
    contested = C.contested_ends(points, routes)[2]
    assert contested.count() == AREAS * (10 + 10 + 1)


def test_band_shares_equal_those_of_the_whole_map(store):
    points, routes, *_ = store
    whole = C.with_bands(C.coverage_map(points, routes)).groupBy("request_id", "band").count()
    found = C.band_shares(points, routes).collect()
    assert {(r.request_id, r.band): r.points for r in found} == {(r.request_id, r.band): r["count"] for r in whole.collect()}
    shares = Counter()
    for r in found:
        shares[r.request_id] += r.share
    assert all(abs(s - 1) < 1e-9 for s in shares.values())


def test_ends_that_one_point_alone_holds(store):
    points, routes, *_, maps, _, _ = store
    want = Counter()
    for (request, _, _), times in maps.items():
        holders = [p for p, seconds in times.items() if seconds == min(times.values())]
        if len(holders) == 1:
            want[request, *holders[0]] += 1
    found = C.sole_fastest(points, routes).collect()
    assert len(found) == len(want) and {(r.request_id, r.x_u, r.y_u): r.worse for r in found} == want


def test_map_in_the_own_area(store):
    points, routes, requests, wanted, maps, area, own = store
    found = C.map_in_area(requests, points, routes, wanted).collect()
    want = {k: min(times.values()) for k, times in maps.items() if (area[k[0]], *k[1:]) in own}
    assert len(found) == len(want) and {(r.request_id, r.x_u, r.y_u): r.seconds for r in found} == want


def test_whole_maps_are_not_shuffled(store):
    points, routes, *_, maps, _, _ = store
    found = C.coverage_map(points, routes)
    assert not _map_shuffles(found)
    rows = found.collect()
    assert len(rows) == len(maps) and {(r.request_id, r.x_u, r.y_u): r.seconds for r in rows} == {
        k: min(times.values()) for k, times in maps.items()}


def _request_tables(spark, folder):
    """Made-up tables: requests 1 and 2 ask for stations in a row, and request 2 replaces request 1."""
    at = datetime.datetime(2026, 1, 1)
    lines = [(k, f"LINESTRING ({s} 36, 7 {e})", seconds, at) for k, (s, e, seconds) in enumerate(
        [(5, 37, 60.0), (5, 38, 500.0), (6, 38, 100.0), (6, 39, 900.0), (5, 40, 7.0), (6, 40, 7.0)])]
    for name, rows in {"routes": lines, "request_revisions": [(2, 1)], "grid_points": [],
                       "coverage_requests": [(1, 1, at, "POINT (5 36)"), (2, 1, at, "MULTIPOINT ((6 36), (6 36))")]}.items():
        schema = TABLES[name]
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def _map_shuffles(df):
    """Shuffles that carry one row per request and end."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines()
            if re.search(r"Exchange hashpartitioning\(request_id#.*(\be[xy]_u#|replaces_id#\w+, x_u#|band#\w+, y_u#)", line)]


def test_json_entries_are_gathered_as_numbers(store):
    points, routes, *_, maps, _, _ = store
    found = C.coverage_json(C.coverage_map(points, routes))
    assert "collect_list(struct(x_u, " in found._jdf.queryExecution().executedPlan().toString()
    assert {r.request_id: len(json.loads(r.json)) for r in found.collect()} == Counter(k[0] for k in maps)
