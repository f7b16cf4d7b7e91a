"""Line, request and number parsing on hand-made rows, odd ones included."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from timecover.functions import wkt as W
from timecover.functions.coords import fmt6, micro, micro_exact
from timecover.sources.requests import request_points


def _half_up(text):
    return int((Decimal(text) * 1000000).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def test_line_variants(spark):
    rows = [
        ("LINESTRING (5.1 36.2, 5.3 36.4)", True),
        ("LINESTRING(5.1 36.2,5.3 36.4)", True),
        ("linestring (5.1 36.2, 5.3 36.4)", True),
        ("  LINESTRING (5.1 36.2 ,  5.3 36.4)\t", True),
        ("LINESTRING (5,1 36,2, 5,3 36.4)", False),
        ("LINESTRING EMPTY", False),
        ("LINESTRING (5.1 36.2)", False),
        ("LINESTRING (5.1 36.2, 5.3", False),
        ("LINESTRING (5.1 36.2, 5.3 36.4", False),
        ("POINT (5.1 36.2)", False),
        (None, False),
    ]
    df = spark.createDataFrame(rows, "wkt string, ok boolean")
    got = df.select("ok", W.is_line(F.col("wkt")).alias("v")).collect()
    assert all(r.ok == r.v for r in got)


def test_line_points_and_ends(spark):
    df = spark.createDataFrame([("  linestring(5.1000005 36.2, 5.2 36.3 ,\t5.3 36.4)\t",)], "wkt string")
    sx, sy = W.line_start(F.col("wkt"))
    ex, ey = W.line_end(F.col("wkt"))
    r = df.select(W.line_points(F.col("wkt")).alias("p"), sx.alias("sx"), sy.alias("sy"),
                  ex.alias("ex"), ey.alias("ey"), W.line_size(F.col("wkt")).alias("n")).first()
    assert [(p.x_u, p.y_u) for p in r.p] == [(5100001, 36200000), (5200000, 36300000), (5300000, 36400000)]
    assert (r.sx, r.sy, r.ex, r.ey, r.n) == (5100001, 36200000, 5300000, 36400000, 3)


def test_request_bodies(spark):
    rows = [
        (1, "GEOMETRYCOLLECTION(POINT(5.1 36.2),POINT(5.3 36.4))", [(5100000, 36200000), (5300000, 36400000)]),
        (2, "POINT(5.1736115 36.0251450)", [(5173612, 36025145)]),
        (3, "MULTIPOINT ((5.1 36.2), (5.3 36.4))", [(5100000, 36200000), (5300000, 36400000)]),
        (4, "MULTIPOINT (5.1 36.2, 5.3 36.4)", [(5100000, 36200000), (5300000, 36400000)]),
        (5, "geometrycollection(point(5.1 36.2),linestring(5.1 36.2, 5.3 36.4))", [(5100000, 36200000)]),
        (6, "GEOMETRYCOLLECTION EMPTY", []),
        (7, "GEOMETRYCOLLECTION(POINT(5.1 36.2),POINT(5.3 36.4)", []),
        (8, "GEOMETRYCOLLECTION (GEOMETRYCOLLECTION (POINT (5.1 36.2)), MULTIPOINT ((5.3 36.4)))",
         [(5100000, 36200000), (5300000, 36400000)]),
        (9, "POINT(5.1 )", []),
        (10, "GEOMETRYCOLLECTION(POINT(5.1 36.2),POINT(5.1 36.2))", [(5100000, 36200000), (5100000, 36200000)]),
    ]
    df = spark.createDataFrame([(i, 1, b) for i, b, _ in rows], "request_id bigint, area_id bigint, body string")
    got = {}
    for r in request_points(df).orderBy("request_id", "pos").collect():
        got.setdefault(r.request_id, []).append((r.x_u, r.y_u))
    for i, _, want in rows:
        assert got.get(i, []) == want, i


def test_rounding_half_up(spark):
    texts = ["5.1736115", "-5.1736115", "36.14499999999997", "5.12345649999", "5.0000005", "0.0000005",
             "12.3456785", "5.12552", "180.0", "5"]
    rnd = random.Random(7)
    texts += [f"{rnd.randint(0, 179)}.{rnd.randint(0, 9999999):07d}" for _ in range(300)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", micro(F.col("t")).alias("a"), micro(F.col("t").cast("double")).alias("b"),
                    micro_exact(F.col("t")).alias("c")).collect()
    for r in got:
        want = _half_up(r.t)
        assert r.a == want and r.c == want, r
        if len(r.t.split(".")[-1]) <= 7:
            assert r.b == want, r


def test_fmt6(spark):
    df = spark.createDataFrame([(5125520,), (-1500000,), (7,), (0,)], "u bigint")
    assert [r.s for r in df.select(fmt6(F.col("u")).alias("s")).collect()] == \
        ["5.125520", "-1.500000", "0.000007", "0.000000"]
