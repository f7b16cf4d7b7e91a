"""Outlines and request bodies of any length and depth, against answers written by hand."""

import pytest

from timecover.sources.boundaries import outline_vertices
from timecover.sources.requests import request_points

N = 50_000


def points_of(spark, body):
    table = spark.createDataFrame([(1, 1, None, body)], "request_id long, area_id long, requested_at timestamp, body string")
    return [(r.x_u, r.y_u) for r in request_points(table).orderBy("pos").collect()]


def test_polygon_with_many_vertices(spark):
    ring = ", ".join(f"{k} {k % 7}" for k in range(N))
    table = spark.createDataFrame([(1, 1, f"POLYGON (({ring}, 0 0))")], "area_id long, ring_id int, wkt string")
    assert outline_vertices(table).count() == N


@pytest.mark.parametrize("body", [
    "GEOMETRYCOLLECTION (" + ", ".join(f"POINT ({k} 1)" for k in range(N)) + ")",
    "MULTIPOINT (" + ", ".join(f"({k} 1)" for k in range(N)) + ")",
    "multipoint(" + ",".join(f"{k} 1" for k in range(N)) + ")"])
def test_many_points(spark, body):
    assert points_of(spark, body) == [(k * 1_000_000, 1_000_000) for k in range(N)]


@pytest.mark.parametrize("depth", [0, 1, 5, 6, 20, 300])
def test_nesting(spark, depth):
    body = "GEOMETRYCOLLECTION(" * depth + "POINT(1 2)" + ", POINT (3 4))" * depth
    assert points_of(spark, body) == [(1_000_000, 2_000_000)] + [(3_000_000, 4_000_000)] * depth


@pytest.mark.parametrize("body", [
    "POINT (1 2), POINT (3 4)", "GEOMETRYCOLLECTION (POINT (1 2)", "GEOMETRYCOLLECTION (POINT (1 2)))",
    "GEOMETRYCOLLECTION (POINT (1 2),)", "GEOMETRYCOLLECTION (POINT (1 2) POINT (3 4))", "(POINT (1 2))", "POINT (1 2) x",
    "GEOMETRYCOLLECTION (POINT (1 2)), GEOMETRYCOLLECTION (POINT (1 2))", "GEOMETRYCOLLECTION ()", "POINT (1,5 2)", "[@)", "@"])
def test_malformed_bodies_give_no_points(spark, body):
    assert points_of(spark, body) == []
