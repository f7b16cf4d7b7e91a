"""The route store: raw line text plus seconds, read into typed routes.

A usable ("valid") route is a LINESTRING of two or more numeric points whose
seconds are present, not NaN and not negative.  Start and end come from the
first and last pair of the text, so a job that needs only the ends never
splits the line into points.  Every other column is computed lazily and
dropped by column pruning when a job does not use it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecover.functions import wkt as W
from timecover.schema import ROUTE_STORE
from timecover.sources.tables import path_exists

TYPED_COLUMNS = [f.name for f in ROUTE_STORE.fields]


def route_reason(routes: DataFrame) -> DataFrame:
    """Each raw row with the first reason it cannot be used, or ``ok``."""
    seconds = F.col("seconds")
    reason = (F.when(~W.is_line(F.col("wkt")), F.lit("bad_text"))
              .when(seconds.isNull(), F.lit("null_seconds"))
              .when(F.isnan(seconds), F.lit("nan_seconds"))
              .when(seconds < 0, F.lit("negative_seconds"))
              .otherwise(F.lit("ok")))
    return routes.withColumn("reason", reason)


def valid_condition() -> "F.Column":
    seconds = F.col("seconds")
    return W.is_line(F.col("wkt")) & seconds.isNotNull() & ~F.isnan(seconds) & (seconds >= 0)


def valid_routes(routes: DataFrame) -> DataFrame:
    """Usable rows, repeats kept, with integer end keys.

    Columns: route_id, sx_u, sy_u, ex_u, ey_u, seconds, loaded_at, n_points,
    pts (``array<struct<x_u,y_u>>``), wkt.
    """
    sx, sy = W.line_start(F.col("wkt"))
    ex, ey = W.line_end(F.col("wkt"))
    return (routes.where(valid_condition())
            .select("route_id",
                    sx.alias("sx_u"), sy.alias("sy_u"), ex.alias("ex_u"), ey.alias("ey_u"),
                    "seconds", "loaded_at",
                    W.line_size(F.col("wkt")).alias("n_points"),
                    W.line_points(F.col("wkt")).alias("pts"),
                    "wkt"))


def route_starts(valid: DataFrame) -> DataFrame:
    """Distinct start points of usable routes (map-side combined)."""
    return valid.select("sx_u", "sy_u").distinct()


def write_typed_store(routes: DataFrame, path: str) -> None:
    """Write the usable routes of a raw store as the typed table at ``path``.

    Rows are sorted by start within each file (no shuffle), so the Parquet
    statistics of the start columns let a scan with a filter on starts skip
    row groups, and the sorted integer keys compress well.
    """
    (valid_routes(routes).select(*TYPED_COLUMNS).sortWithinPartitions("sx_u", "sy_u")
     .write.mode("errorifexists").parquet(path))


def read_typed_store(spark: SparkSession, path: str) -> DataFrame:
    """The typed route table at ``path``; a job reads only the columns it selects."""
    return spark.read.schema(ROUTE_STORE).parquet(path)


ROUTE_TEXT = "wkt string, seconds double"


def read_route_text(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """The route store in its text form: per line, the line text, a tab, then seconds.

    A folder that does not exist is an empty store, not an error.  With
    ``strict`` a line whose text is not a LINESTRING fails the job, since a
    store written by ``route_store_export`` holds only usable lines and a bad
    one means the files were damaged; otherwise such rows are returned as
    they are, for ``route_reason`` to label.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], ROUTE_TEXT)
    parts = F.split(F.col("value"), "\t")
    rows = spark.read.text(path).select(F.get(parts, 0).alias("wkt"), F.get(parts, 1).cast("double").alias("seconds"))
    if not strict:
        return rows
    checked = F.when(W.is_line(F.col("wkt")), F.col("wkt")).otherwise(
        F.raise_error(F.concat(F.lit("route store line is not a LINESTRING: "), F.coalesce(F.col("wkt"), F.lit("")))))
    return rows.select(checked.alias("wkt"), "seconds")
