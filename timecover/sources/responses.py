"""Router answers read from their JSON bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timecover.functions import router as R
from timecover.functions.coords import micro


def route_answers(route_responses: DataFrame) -> DataFrame:
    """One row per answer with the asked pair and what the body says.

    Columns: response_id, received_at, asked pair (sx_u, sy_u, ex_u, ey_u),
    parsed, code, seconds, n_points, coords (array<struct<x_u,y_u>>), usable.
    """
    j = R.route_answer(F.col("body"))
    first = F.get(j["routes"], 0)
    coords = F.transform(first["geometry"]["coordinates"], R.coord_struct)
    n = R.size_or_null(coords)
    return route_responses.select(
        "response_id", "received_at",
        micro(F.col("start_lon")).alias("sx_u"), micro(F.col("start_lat")).alias("sy_u"),
        micro(F.col("end_lon")).alias("ex_u"), micro(F.col("end_lat")).alias("ey_u"),
        R.well_formed(F.col("body")).alias("parsed"),
        j["code"].alias("code"),
        first["duration"].alias("seconds"),
        n.cast("int").alias("n_points"),
        coords.alias("coords"),
    ).withColumn("usable", F.coalesce(
        F.col("parsed") & (F.col("code") == "Ok") & F.col("seconds").isNotNull() & (F.col("n_points") >= 2),
        F.lit(False)))


def usable_answers(route_responses: DataFrame) -> DataFrame:
    return route_answers(route_responses).where("usable")


def trip_answers(trip_responses: DataFrame) -> DataFrame:
    """One row per change: parsed, code and the first trip (repeats folded)."""
    t = trip_responses.dropDuplicates(["change_id"])
    j = R.trip_answer(F.col("body"))
    return t.select("change_id", R.well_formed(F.col("body")).alias("parsed"),
                    j["code"].alias("code"), j["trips"].alias("trips"))


def nearest_answers(nearest_responses: DataFrame) -> DataFrame:
    """One row per (change_id, pos): parsed, code, and of the first waypoint whether it exists, its first node and location.

    ``node_id`` is null when the waypoint's first node is missing or no number.
    """
    t = nearest_responses.dropDuplicates(["change_id", "pos"])
    j = R.nearest_answer(F.col("body"))
    wp = F.get(j["waypoints"], 0)
    return t.select("change_id", "pos", R.well_formed(F.col("body")).alias("parsed"), j["code"].alias("code"),
                    F.coalesce(F.get_json_object("body", "$.waypoints[0]") != "null", F.lit(False)).alias("has_waypoint"),
                    R.first_number(F.get_json_object("body", "$.waypoints[0].nodes")).alias("node_id"),
                    micro(F.get(wp["location"], 0)).alias("x_u"), micro(F.get(wp["location"], 1)).alias("y_u"))
