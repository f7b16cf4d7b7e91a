"""Travel-time model job: fill missing or bad route durations with predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecover.operators import model as M
from timecover.plans.common import tables
from timecover.sources.tables import spread_partitions


def travel_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on usable routes (held-out fifth excluded) and predict seconds for routes without usable seconds.

    Returns route_id, stored seconds (null, NaN or negative) and predicted_seconds.
    """
    (routes,) = tables(spark, data_dir, "routes")
    feats = M.route_features(spread_partitions(routes, "route_id"))
    labelled = feats.where("label_ok")
    model = M.fit(labelled.where(~M.held_out(labelled)))
    bad = feats.where(~F.col("label_ok"))
    out = model.transform(bad).select("route_id", "seconds", F.col("prediction").alias("predicted_seconds"))
    return out
