"""Coverage requests: station sets written as WKT point text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timecover.functions.wkt import body_points


def request_points(requests: DataFrame) -> DataFrame:
    """One row per point occurrence: request_id, area_id, pos (1-based), x_u, y_u.

    Every POINT at any depth and every MULTIPOINT member counts, in order of
    appearance, repeats kept; a malformed body gives no rows.
    """
    exploded = requests.select("request_id", "area_id",
                               F.posexplode(body_points(F.col("body"))).alias("p0", "pt"))
    return exploded.select("request_id", "area_id", (F.col("p0") + 1).cast("int").alias("pos"),
                           F.col("pt.x_u").alias("x_u"), F.col("pt.y_u").alias("y_u"))


def request_point_arrays(requests: DataFrame) -> DataFrame:
    """request_id, area_id and the ordered point array (empty when none)."""
    return requests.select("request_id", "area_id", body_points(F.col("body")).alias("pts"))


def distinct_request_points(points: DataFrame) -> DataFrame:
    """request_id, x_u, y_u with repeats folded and the first position kept."""
    return points.groupBy("request_id", "x_u", "y_u").agg(F.min("pos").alias("first_pos"))
