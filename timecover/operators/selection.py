"""Map clicks into selections: each click selects its point, or deselects it if it was selected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timecover.functions.coords import micro, point_wkt


def clicks_per_point(clicks: DataFrame) -> DataFrame:
    """session_id, x_u, y_u with the number of clicks and the latest one."""
    return clicks.groupBy("session_id", micro(F.col("lon")).alias("x_u"), micro(F.col("lat")).alias("y_u")).agg(
        F.count(F.lit(1)).alias("clicks"), F.max("clicked_at").alias("last_click"))


def selection_requests(parts: DataFrame) -> DataFrame:
    """session_id, points, last_click, body: what each session has selected, as a coverage request.

    ``parts`` are rows of ``clicks_per_point``, any number for one point.  The
    body lists the selected points in the order in which they were last
    selected; a session that has deselected everything asks for an empty
    collection.  Points are added up before a session's rows meet, so a task
    holds a session's selected points, never its clicks.
    """
    points = parts.groupBy("session_id", "x_u", "y_u").agg(F.sum("clicks").alias("clicks"), F.max("last_click").alias("last_click"))
    selected = F.when(F.col("clicks") % 2 == 1, F.struct("last_click", "x_u", "y_u"))
    sessions = points.groupBy("session_id").agg(F.array_sort(F.collect_list(selected)).alias("selected"),
                                                F.max("last_click").alias("last_click"))
    texts = F.transform("selected", lambda p: point_wkt(p["x_u"], p["y_u"], space=False))
    body = F.when(F.size("selected") == 0, "GEOMETRYCOLLECTION EMPTY").otherwise(
        F.concat(F.lit("GEOMETRYCOLLECTION("), F.array_join(texts, ","), F.lit(")")))
    return sessions.select("session_id", F.size("selected").cast("long").alias("points"), "last_click", body.alias("body"))
