"""Helpers for the job functions: load tables, find a folder to write to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timecover.session import workspace_dir
from timecover.sources.routes import read_typed_store, valid_routes
from timecover.sources.tables import read_table, spread_partitions


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def usable_routes(spark: SparkSession, data_dir: str, geometry: bool = False) -> DataFrame:
    """Usable routes of the store; ``geometry`` when the job parses every point of each line."""
    routes = read_table(spark, data_dir, "routes")
    return valid_routes(spread_partitions(routes, "route_id") if geometry else routes)


def map_routes(spark: SparkSession, data_dir: str, typed_store: str | None = None) -> DataFrame:
    """Usable routes for jobs that need only starts, ends and seconds.

    The typed table at ``typed_store`` when one is given (the route text was
    parsed once, when it was written), else the routes of ``data_dir``.
    """
    return read_typed_store(spark, typed_store) if typed_store else usable_routes(spark, data_dir)


def out_dir(spark: SparkSession, job: str, given: str | None = None) -> str:
    """The folder a job writes to: the one given, else a new one in the workspace."""
    return given or workspace_dir(spark, job)
