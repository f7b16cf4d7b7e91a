"""Roads applied one after another to a route store, worked out for all steps at once.

A road removes the routes near it, and the router's answer for each removed
(start, end) joins.  Applying the roads in turn would take a pass over the
store for each of them.  But a route goes at the first road that is near it,
and once an answer has joined it never stays away: a later road near it removes
it, its pair is then asked for again, and it is back in the same step.  So each
step's counts follow from which roads are near which lines, found in one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from timecover.operators import spatial as SP
from timecover.operators.common import materialize

PAIR = ["sx_u", "sy_u", "ex_u", "ey_u"]


def distinct_roads(steps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``steps`` (scenario_id, pos, pts) with a road number instead of points, and the roads (road, pts), each once."""
    roads = steps.groupBy("pts").agg(F.min(F.struct("scenario_id", "pos")).alias("road"))
    return steps.join(roads, "pts").select("scenario_id", "pos", "road"), roads.select("road", "pts")


def near_roads(lines: DataFrame, key: str, roads: DataFrame) -> DataFrame:
    """road, key: which of ``lines`` (key, pts) each road passes."""
    return SP.near_pairs(SP.segments(lines, [key]), SP.segments(roads, ["road"]), route_id=key, road_id="road")


def first_removals(steps: DataFrame, hits: DataFrame) -> DataFrame:
    """scenario_id, route_id, the route's pair, pos: the step at which each route leaves each scenario's store."""
    first = steps.groupBy("scenario_id", "road").agg(F.min("pos").alias("pos"))
    return hits.join(first, "road").groupBy("scenario_id", "route_id", *PAIR).agg(F.min("pos").alias("pos"))


def replay_counts(steps: DataFrame, removals: DataFrame, answers: DataFrame, answer_hits: DataFrame,
                  store_size: int) -> DataFrame:
    """scenario_id, pos, removed, added, store_routes for every step.

    ``answers`` (response_id and pair) holds the answer of each removed pair
    that has one, ``answer_hits`` the roads near its line.
    """
    joined = materialize(removals.groupBy("scenario_id", *PAIR).agg(F.min("pos").alias("since"))
                         .join(answers.select("response_id", *PAIR), PAIR).select("scenario_id", "response_id", "since"))
    again = (answer_hits.join(steps, "road").join(joined, ["scenario_id", "response_id"]).where(F.col("pos") > F.col("since"))
             .select("scenario_id", "pos", F.lit(1).alias("removed"), F.lit(1).alias("added")))
    events = (removals.select("scenario_id", "pos", F.lit(1).alias("removed"), F.lit(0).alias("added"))
              .unionByName(joined.select("scenario_id", F.col("since").alias("pos"), F.lit(0).alias("removed"), F.lit(1).alias("added")))
              .unionByName(again)
              .unionByName(steps.select("scenario_id", "pos", F.lit(0).alias("removed"), F.lit(0).alias("added"))))
    counts = events.groupBy("scenario_id", "pos").agg(F.sum("removed").alias("removed"), F.sum("added").alias("added"))
    so_far = Window.partitionBy("scenario_id").orderBy("pos")
    return counts.withColumn("store_routes", F.lit(store_size) + F.sum(F.col("added") - F.col("removed")).over(so_far))
