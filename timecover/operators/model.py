"""Travel-time model: predict a route's seconds from its line and start.

Trained with Spark ML gradient-boosted trees on the usable routes, so both
feature building and training are distributed.  Rows are split into training
and held-out sets by a hash of their start and end, so later versions of one
route never fall on both sides.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timecover.functions import wkt as W
from timecover.operators.common import evaluate_once

FEATURES = ["length_u", "direct_u", "n_points", "sx", "sy", "ex", "ey"]


def planar_length(pts: str = "pts") -> "F.Column":
    """Sum of segment lengths of a point array, in microdegrees."""
    from timecover.operators.spatial import consecutive_pairs
    return F.aggregate(
        consecutive_pairs(F.col(pts)), F.lit(0.0),
        lambda acc, s: acc + F.sqrt(F.pow((s["b"]["x_u"] - s["a"]["x_u"]).cast("double"), 2)
                                    + F.pow((s["b"]["y_u"] - s["a"]["y_u"]).cast("double"), 2)))


def route_features(routes: DataFrame) -> DataFrame:
    """Every raw row with a usable line: route_id, seconds as stored, the features, and ``label_ok``."""
    lines = evaluate_once(routes.where(W.is_line(F.col("wkt"))).select(
        "route_id", "seconds", W.line_points(F.col("wkt")).alias("pts")), "pts")
    first, last = F.get(F.col("pts"), 0), F.get(F.col("pts"), F.size("pts") - 1)
    dx, dy = (last["x_u"] - first["x_u"]).cast("double"), (last["y_u"] - first["y_u"]).cast("double")
    s = F.col("seconds")
    return lines.select(
        "route_id", "seconds",
        planar_length().alias("length_u"), F.sqrt(dx * dx + dy * dy).alias("direct_u"),
        F.size("pts").cast("double").alias("n_points"),
        first["x_u"].cast("double").alias("sx"), first["y_u"].cast("double").alias("sy"),
        last["x_u"].cast("double").alias("ex"), last["y_u"].cast("double").alias("ey"),
        F.coalesce(s.isNotNull() & ~F.isnan(s) & (s >= 0), F.lit(False)).alias("label_ok"))


def held_out(df: DataFrame, fold: int = 5) -> "F.Column":
    return F.pmod(F.xxhash64("sx", "sy", "ex", "ey"), F.lit(fold)) == 0


def fit(train: DataFrame, max_iter: int = 30, depth: int = 3, seed: int = 7) -> PipelineModel:
    pipe = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            GBTRegressor(labelCol="seconds", featuresCol="features", maxIter=max_iter,
                                         maxDepth=depth, seed=seed)])
    # Training reads its rows several times; kept, their lines are parsed once.
    kept = train.persist()
    try:
        return pipe.fit(kept)
    finally:
        kept.unpersist()


def r2(model: PipelineModel, test: DataFrame) -> float:
    return RegressionEvaluator(labelCol="seconds", predictionCol="prediction", metricName="r2").evaluate(
        model.transform(test))
