"""Inputs that stored tables rarely hold: line breaks in lines, empty tables, late files, stops half-way.  All made up."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from timecover.functions import wkt as W
from timecover.operators import spatial as SP
from timecover.plans import grid_jobs as grd
from timecover.plans import road_jobs as rd
from timecover.schema import TABLES
from timecover.sources.routes import valid_routes
from timecover.streaming import feeds


def write(spark, folder, table, rows):
    spark.createDataFrame(rows, TABLES[table]).coalesce(1).write.parquet(os.path.join(folder, table + ".parquet"))


@pytest.mark.parametrize("gap", [" ", "\n", "\r\n", "\t"])
def test_lines_with_any_white_space(spark, gap):
    text = "LINESTRING (1 2,3 4, 5 6)".replace(" ", gap)
    (row,) = valid_routes(spark.createDataFrame([(1, text, 5.0, None)], TABLES["routes"])).collect()
    assert [(p.x_u, p.y_u) for p in row.pts] == [(1000000, 2000000), (3000000, 4000000), (5000000, 6000000)]
    assert (row.sx_u, row.ey_u, row.n_points) == (1000000, 6000000, 3)


def test_reasons_of_unusable_nearest_answers(spark, scratch):
    answers = ['{"code":"Ok","way', '{"code":"NoSegment"}', '{"waypoints":[{"nodes":[3]}]}', '{"code":"Ok","waypoints":[]}',
               '{"code":"Ok","waypoints":[null]}', '{"code":"Ok","waypoints":[{"location":[1,2]}]}',
               '{"code":"Ok","waypoints":[{"nodes":[null,4]}]}', '{"code":"Ok","waypoints":[{"nodes":["7"]}]}',
               '{"code":"Ok","waypoints":[{"nodes":[-1,0]}]}', '{"code":"Ok","waypoints":[{"nodes":[5000000001,0],"location":[1,2]}]}']
    write(spark, scratch, "trip_responses", [])
    write(spark, scratch, "nearest_responses", [(1, i, body) for i, body in enumerate(answers)])
    reasons = {r.pos: r.reason for r in rd.nearest_rejects(spark, scratch).collect()}
    assert reasons == {0: "bad_json", 1: "not_ok", 2: "not_ok", 3: "no_waypoint", 4: "no_waypoint", 5: "no_node",
                       6: "no_node", 7: "no_node", 8: "negative_node"}
    assert [(r.pos, r.node_id, r.x_u) for r in rd.nearest_node(spark, scratch).collect()] == [(9, 5000000001, 1000000)]


def test_grid_export_of_no_points_and_numeric_variants(spark, scratch):
    write(spark, scratch, "grid_points", [])
    assert grd.grid_export(spark, scratch, os.path.join(scratch, "none")).collect() == []
    other = os.path.join(scratch, "other")
    write(spark, other, "grid_points", [(1, "007", 1.5, 2.5)])
    assert [tuple(r) for r in grd.grid_export(spark, other, os.path.join(scratch, "some")).collect()] == [
        (1, "007", "1.500000,2.500000")]


def test_sample_text_keeps_the_first_points(spark, scratch):
    rows = [(1, "fitted", 2.0, 1.0), (1, "fitted", 1.0, 9.0), (1, "fitted", 1.0, 9.0), (1, "fitted", 3.0, 3.0),
            (1, "fitted", None, 0.0), (2, "regular", 1.0, 1.0)]
    write(spark, scratch, "grid_points", rows)
    assert [tuple(r) for r in grd.grid_sample_text(spark, scratch, n=2).collect()] == [
        (1, 2, "POINT (1.000000 9.000000),POINT (2.000000 1.000000)")]


def test_nearest_without_nodes_and_across_the_map(spark):
    points = spark.createDataFrame([(1, -179_000_000, -80_000_000), (2, 5, 5)], "station_id long, x_u long, y_u long")
    nodes = spark.createDataFrame([(9, 179_000_000, 80_000_000)], "node_id long, x_u long, y_u long")
    assert SP.nearest(points, nodes.where("false")).collect() == []
    assert {r.station_id: r.node_id for r in SP.nearest(points, nodes).collect()} == {1: 9, 2: 9}


def change_files(data_dir, folder, newest_first):
    """road_changes as five arrival files."""
    order = "descending" if newest_first else "ascending"
    table = pq.read_table(os.path.join(data_dir, "road_changes.parquet")).sort_by([("received_at", order)])
    os.makedirs(folder)
    n = -(-table.num_rows // 5)
    for k in range(5):
        path = os.path.join(folder, f"{k}.parquet")
        pq.write_table(table.slice(k * n, n), path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))


@pytest.mark.parametrize("newest_first", [True, False])
def test_window_counts_do_not_depend_on_the_order_of_files(spark, data_root, scratch, newest_first):
    data_dir, src = os.path.join(data_root, "sf0.01"), os.path.join(scratch, "in")
    change_files(data_dir, src, newest_first)
    got = feeds.road_change_windows_feed(spark, src, os.path.join(scratch, "out"), os.path.join(scratch, "ck"), max_files=1)
    want = rd.road_change_windows(spark, data_dir).select(*got.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_feed_resumes_after_a_stop_in_its_first_batch(spark, data_root, scratch):
    data_dir, src, out = os.path.join(data_root, "sf0.01"), os.path.join(scratch, "in"), os.path.join(scratch, "out")
    change_files(data_dir, src, True)
    for folder in (out, out + "-ids"):  # what a batch leaves that was stopped while it wrote
        os.makedirs(os.path.join(folder, "batch_id=0", "_temporary", "0"))
    routes = spark.read.schema(TABLES["routes"]).parquet(os.path.join(data_dir, "routes.parquet"))
    got = feeds.road_change_feed(spark, src, routes, out, os.path.join(scratch, "ck"), max_files=2)
    want = rd.routes_near_road(spark, data_dir).select(*got.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
