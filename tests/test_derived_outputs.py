"""Jobs without a fixed row-by-row answer, checked by their laws or held-out accuracy."""

import json
import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from timecover.operators import model as M
from timecover.plans import coverage_jobs as cov
from timecover.plans import grid_jobs as grd
from timecover.plans import store_jobs as sto
from timecover.plans.common import tables, usable_routes


def _data(data_root):
    return os.path.join(data_root, "sf0.01")


def test_coverage_json_matches_map(spark, data_root):
    d = _data(data_root)
    m = defaultdict(dict)
    for r in cov.coverage_map(spark, d).collect():
        m[r.request_id][f"POINT ({r.x_u / 1e6:.6f} {r.y_u / 1e6:.6f})"] = r.seconds
    got = {r.request_id: json.loads(r.json) for r in cov.coverage_json(spark, d).collect()}
    assert got == dict(m)


def test_approx_quantiles_within_rank_bound(spark, data_root):
    d = _data(data_root)
    vals = defaultdict(list)
    for r in cov.coverage_map(spark, d).collect():
        vals[r.request_id].append(r.seconds)
    for r in cov.approx_coverage_quantiles(spark, d).collect():
        v = sorted(vals[r.request_id])
        n = len(v)
        assert r.rows == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_approx_distinct_ends_within_five_percent(spark, data_root):
    d = _data(data_root)
    exact = {(r.sx_u, r.sy_u): r.n for r in usable_routes(spark, d).groupBy("sx_u", "sy_u").agg(
        F.countDistinct("ex_u", "ey_u").alias("n")).collect()}
    got = {(r.sx_u, r.sy_u): r.ends for r in sto.approx_distinct_ends(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_travel_time_model_held_out_accuracy(spark, data_root):
    d = _data(data_root)
    (routes,) = tables(spark, d, "routes")
    feats = M.route_features(routes).where("label_ok")
    train, test = feats.where(~M.held_out(feats)), feats.where(M.held_out(feats))
    score = M.r2(M.fit(train), test)
    # baseline: seconds proportional to line length alone
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    base = Pipeline(stages=[VectorAssembler(inputCols=["length_u"], outputCol="features"),
                            LinearRegression(labelCol="seconds")]).fit(train)
    assert score >= 0.7 and score > M.r2(base, test) + 0.2


def test_route_store_export_round_trip(spark, data_root, scratch):
    d = _data(data_root)
    back = sto.route_store_export(spark, d, files=4, dest=os.path.join(scratch, "export"))
    assert len([f for f in os.listdir(os.path.join(scratch, "export")) if f.startswith("part-")]) == 4
    want = sorted((r.route_id, r.seconds) for r in usable_routes(spark, d).collect())
    assert back.count() == len(want)
    assert sorted(r.seconds for r in back.collect()) == sorted(s for _, s in want)


def test_grid_export_splits_large_folders(spark, data_root, scratch):
    d = _data(data_root)
    whole = sorted(tuple(r) for r in grd.grid_export(spark, d, dest=os.path.join(scratch, "one")).collect())
    split_dir = os.path.join(scratch, "split")
    # On tables this small adaptive execution would merge the buckets back into one task.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        split = sorted(tuple(r) for r in grd.grid_export(spark, d, dest=split_dir, rows_per_file=50).collect())
    finally:
        spark.conf.set(key, before)
    assert split == whole
    files = defaultdict(int)
    for root, _, names in os.walk(split_dir):
        files[root] += sum(1 for n in names if n.startswith("part-"))
    rows = defaultdict(int)
    for area, variant, _ in whole:
        rows[os.path.join(split_dir, f"area_id={area}", f"variant={variant}")] += 1
    assert all(1 < files[k] <= math.ceil(n / 50) for k, n in rows.items() if n > 50)
