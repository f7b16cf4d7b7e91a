"""Road changes: the feed of changed roads as line text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timecover.functions import wkt as W


def valid_changes(road_changes: DataFrame) -> DataFrame:
    """One row per change whose text is a line of two or more points.

    Repeated deliveries are identical rows, so any copy represents the change.
    Adds ``pts`` (``array<struct<x_u,y_u>>``).
    """
    return (road_changes.where(W.is_line(F.col("wkt")))
            .dropDuplicates(["change_id"])
            .withColumn("pts", W.line_points(F.col("wkt"))))


def road_points(changes: DataFrame) -> DataFrame:
    """change_id, pos (1-based), x_u, y_u of each valid change."""
    return (changes.select("change_id", F.posexplode("pts").alias("p0", "pt"))
            .select("change_id", (F.col("p0") + 1).cast("int").alias("pos"),
                    F.col("pt.x_u").alias("x_u"), F.col("pt.y_u").alias("y_u")))
