"""Feeds stop and restart without repeats or gaps."""

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq

from timecover.plans import coverage_jobs as cov
from timecover.plans import road_jobs as rd
from timecover.plans.common import tables
from timecover.schema import TABLES
from timecover.sources.routes import read_typed_store, write_typed_store
from timecover.streaming import feeds


def _split_changes(spark, data_dir, folder, parts):
    """Write road_changes as several arrival files, in received_at order, each a copy of a slice."""
    table = pq.read_table(os.path.join(data_dir, "road_changes.parquet")).sort_by("received_at")
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), os.path.join(folder, f"part-{i:03d}.parquet"))
    return bounds


def test_road_feed_restart(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    src, out, ck = os.path.join(scratch, "in"), os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    table = pq.read_table(os.path.join(data_dir, "road_changes.parquet")).sort_by("received_at")
    # first run sees two files, the restart sees two more (one repeats a delivery of the first)
    os.makedirs(src)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half // 2), os.path.join(src, "a.parquet"))
    pq.write_table(table.slice(half // 2, half - half // 2), os.path.join(src, "b.parquet"))
    (routes,) = tables(spark, data_dir, "routes")
    feeds.road_change_feed(spark, src, routes, out, ck)
    pq.write_table(table.slice(half), os.path.join(src, "c.parquet"))
    pq.write_table(table.slice(0, 1), os.path.join(src, "d.parquet"))
    result = feeds.road_change_feed(spark, src, routes, out, ck)
    got = sorted((r.change_id, r.hits) for r in result.collect())
    want = sorted((r.change_id, r.hits) for r in rd.routes_near_road(spark, data_dir).collect())
    assert got == want


def test_windows_feed_equals_batch(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    src = os.path.join(scratch, "in")
    _split_changes(spark, data_dir, src, 4)
    got = feeds.road_change_windows_feed(spark, src, os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    want = rd.road_change_windows(spark, data_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))


def test_request_feed_restart(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    src, out, ck = os.path.join(scratch, "in"), os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    table = pq.read_table(os.path.join(data_dir, "coverage_requests.parquet")).sort_by("requested_at")
    (routes,) = tables(spark, data_dir, "routes")
    typed = os.path.join(scratch, "typed")
    write_typed_store(routes, typed)
    # first run sees two files, the restart sees two more (one repeats a delivery of the first)
    os.makedirs(src)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half // 2), os.path.join(src, "a.parquet"))
    pq.write_table(table.slice(half // 2, half - half // 2), os.path.join(src, "b.parquet"))
    feeds.coverage_request_feed(spark, src, read_typed_store(spark, typed), out, ck)
    pq.write_table(table.slice(half), os.path.join(src, "c.parquet"))
    pq.write_table(table.slice(0, 1), os.path.join(src, "d.parquet"))
    result = feeds.coverage_request_feed(spark, src, read_typed_store(spark, typed), out, ck)
    got = sorted(tuple(r) for r in result.collect())
    want = sorted(tuple(r) for r in cov.coverage_map(spark, data_dir).select(*result.columns).collect())
    assert got == want


def test_feeds_take_files_in_any_order(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    table = pq.read_table(os.path.join(data_dir, "coverage_requests.parquet")).sort_by([("requested_at", "descending")])
    for k in range(3):  # newest first
        n = -(-table.num_rows // 3)
        pq.write_table(table.slice(k * n, n), os.path.join(src, f"{k}.parquet"))
        os.utime(os.path.join(src, f"{k}.parquet"), (1_700_000_000 + k, 1_700_000_000 + k))
    (routes,) = tables(spark, data_dir, "routes")
    write_typed_store(routes, os.path.join(scratch, "typed"))
    result = feeds.coverage_request_feed(spark, src, read_typed_store(spark, os.path.join(scratch, "typed")),
                                         os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    want = cov.coverage_map(spark, data_dir).select(*result.columns)
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, want.collect()))


def test_road_feed_keeps_segments_and_not_every_cell_of_a_long_route(spark, scratch, monkeypatch):
    sizes = []

    def kept(df, keep=feeds.materialize):
        sizes.append(keep(df))
        return sizes[-1]

    monkeypatch.setattr(feeds, "materialize", kept)
    at = datetime.datetime(2026, 1, 1)
    routes = spark.createDataFrame([(1, "LINESTRING (5 36, 25 36)", 60.0, at)], TABLES["routes"])
    roads = [(7, 1, at, at, "LINESTRING (15 35.999, 15 36.001)"), (8, 1, at, at, "LINESTRING (15 37, 15 38)")]
    src = os.path.join(scratch, "in")
    spark.createDataFrame(roads, TABLES["road_changes"]).write.parquet(src)
    got = feeds.road_change_feed(spark, src, routes, os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    assert sorted(map(tuple, got.collect())) == [(7, 1), (8, 0)]
    assert sizes[0].count() == 1
