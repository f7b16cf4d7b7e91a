"""Physical plans have the shape the jobs are designed for."""

import datetime
import os
from types import SimpleNamespace

from timecover.operators import common as CM
from timecover.operators import coverage as C
from timecover.operators import model as M
from timecover.operators.common import checked_broadcast
from timecover.plans import coverage_jobs as cov
from timecover.plans import road_jobs as rd
from timecover.plans import store_jobs as sto
from timecover.schema import TABLES


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df):
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_time_map_broadcasts_requests_and_prunes_columns(spark, data_root):
    df = cov.coverage_map(spark, os.path.join(data_root, "sf0.01"))
    text = _formatted(df)
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    routes_scan = [ln for ln in text.splitlines() if "ReadSchema: struct<wkt:string,seconds:double>" in ln]
    assert routes_scan, "the route scan must read only the line text and seconds"
    assert "PushedFilters: [IsNotNull(seconds)" in text


def test_near_road_join_is_an_equi_join(spark, data_root):
    df = rd.routes_near_road(spark, os.path.join(data_root, "sf0.01"))
    text = _formatted(df)
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "BroadcastHashJoin" in text


def test_time_map_combines_before_shuffle(spark, data_root):
    text = _formatted(cov.coverage_map(spark, os.path.join(data_root, "sf0.01")))
    assert "partial_min(seconds" in text


def test_typed_store_map_reads_keys_only(spark, data_root):
    df = cov.coverage_from_typed_store(spark, os.path.join(data_root, "sf0.01"))
    text = _formatted(df)
    schemas = [ln.split("ReadSchema: ")[1] for ln in text.splitlines() if "ReadSchema: " in ln]
    store_scan = [s for s in schemas if "sx_u" in s]
    assert store_scan == ["struct<sx_u:bigint,sy_u:bigint,ex_u:bigint,ey_u:bigint,seconds:double>"]
    assert "RLIKE(wkt" not in text
    assert "BroadcastHashJoin" in text and "partial_min(seconds" in text


def _no_auto_broadcast(spark):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    return before


def _restore(spark, before):
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_large_request_side_prefilters_routes_by_start(spark, monkeypatch):
    u = 1000000
    routes = spark.createDataFrame(
        [(1 * u, 1 * u, 5 * u, 5 * u, 100.0), (1 * u, 1 * u, 6 * u, 6 * u, 300.0), (2 * u, 2 * u, 6 * u, 6 * u, 200.0),
         (3 * u, 3 * u, 7 * u, 7 * u, 50.0), (4 * u, 4 * u, 7 * u, 7 * u, 10.0)],
        "sx_u bigint, sy_u bigint, ex_u bigint, ey_u bigint, seconds double")
    # six (request, point) rows over two distinct points
    starts = spark.createDataFrame([(r, x * u, x * u) for r in (1, 2, 3) for x in (1, 2)],
                                   "request_id bigint, x_u bigint, y_u bigint")
    want = sorted(tuple(r) for r in C.fastest_from(starts, routes, ["request_id"]).collect())
    before = _no_auto_broadcast(spark)
    try:
        monkeypatch.setattr(CM, "BROADCAST_MAX_ROWS", 3)
        df = C.fastest_from(starts, routes, ["request_id"])
        plan = _formatted(df)
        got = sorted(tuple(r) for r in df.collect())
    finally:
        _restore(spark, before)
    assert "BroadcastHashJoin LeftSemi" in plan
    assert "SortMergeJoin Inner" in plan
    assert got == want and len(want) == 6


def test_broadcast_bound_by_rows_and_bytes(spark):
    big = spark.range(100000).selectExpr("id AS k", "id * 2 AS v")
    small = spark.range(1000).selectExpr("id AS k", "repeat('x', 5) AS tag")
    # Spark's own size-based broadcast is turned off so that only the check decides.
    before = _no_auto_broadcast(spark)
    try:
        def joins(side):
            return _plan(big.join(side, "k"))

        assert "BroadcastHashJoin" in joins(checked_broadcast(small, max_rows=1000))
        assert "BroadcastHashJoin" not in joins(checked_broadcast(small, max_rows=999))
        # 1000 rows of about 28 bytes fit in 28 kB but not in 20 kB
        assert "BroadcastHashJoin" in joins(checked_broadcast(small, max_bytes=28000))
        assert "BroadcastHashJoin" not in joins(checked_broadcast(small, max_bytes=20000))
    finally:
        _restore(spark, before)


def test_segments_of_copies_are_folded_without_shuffling_segments(spark, scratch):
    at = datetime.datetime(2026, 1, 1)
    rows = [(1, "LINESTRING (5 36, 6 36, 6 37)", 60.0, at), (1, "linestring(5 36,6 36, 6 37)", 60.0, at), (2, "LINESTRING (5 36, 6 36)", 9.0, at)]
    spark.createDataFrame(rows, TABLES["routes"]).write.parquet(os.path.join(scratch, "routes.parquet"))
    found = sto.route_segments(spark, scratch)
    shuffled = [line for line in _plan(found).splitlines() if "Exchange" in line]
    assert len(shuffled) == 1 and "hashpartitioning(route_id" in shuffled[0] and "x1_u" not in shuffled[0]
    assert sorted((r.route_id, r.seq, r.xmin, r.ymax) for r in found.collect()) == [
        (1, 1, 5000000, 36000000), (1, 2, 6000000, 37000000), (2, 1, 5000000, 36000000)]


def test_model_is_trained_on_kept_rows(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(M, "Pipeline", lambda stages: SimpleNamespace(fit=lambda df: kept.append(df.storageLevel.useMemory)))
    train = spark.createDataFrame([(60.0, 1.0)], "seconds double, length_u double")
    M.fit(train)
    assert kept == [True] and not train.storageLevel.useMemory
