"""Grid point files: raw lattice rows into clean integer points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timecover.functions.coords import micro


def _has_coords() -> "F.Column":
    return F.col("lon").isNotNull() & F.col("lat").isNotNull()


def clean_grid(grid_points: DataFrame) -> DataFrame:
    """Distinct (area_id, variant, x_u, y_u) of rows with both coordinates."""
    return (grid_points.where(_has_coords())
            .select("area_id", "variant", micro(F.col("lon")).alias("x_u"), micro(F.col("lat")).alias("y_u"))
            .distinct())


def grid_quarantine(grid_points: DataFrame) -> DataFrame:
    """Rows that cannot be placed: a coordinate is missing."""
    return grid_points.where(~_has_coords()).withColumn("reason", F.lit("null_coordinate"))


def variant_points(grid_points: DataFrame, variant: str) -> DataFrame:
    """Distinct (area_id, x_u, y_u) of one variant (``regular`` or ``fitted``)."""
    return (grid_points.where(_has_coords() & (F.col("variant") == F.lit(variant)))
            .select("area_id", micro(F.col("lon")).alias("x_u"), micro(F.col("lat")).alias("y_u"))
            .distinct())


def regular_points(grid_points: DataFrame) -> DataFrame:
    return variant_points(grid_points, "regular")


def fitted_points(grid_points: DataFrame) -> DataFrame:
    return variant_points(grid_points, "fitted")
