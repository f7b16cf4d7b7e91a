"""Streaming jobs run over the tables of a data folder, to completion."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from timecover.operators import spatial as SP
from timecover.operators.store import VersionedStore
from timecover.plans import oracle_parts as O
from timecover.plans.common import out_dir, tables
from timecover.sources.routes import read_typed_store, write_typed_store
from timecover.sources.tables import path_exists, table_path
from timecover.streaming import feeds


def road_change_feed(spark: SparkSession, data_dir: str, dest: str | None = None,
                     cell_index: str | None = None) -> DataFrame:
    """Road changes as a stream: near-route counts appended per change.

    With ``cell_index`` (a stored cell index of the route store) the feed
    reads it instead of cutting the routes into cells when it starts.
    """
    folder = out_dir(spark, "road-change-feed", dest)
    (routes,) = tables(spark, data_dir, "routes")
    cells = SP.read_cell_index(spark, cell_index) if cell_index else None
    return feeds.road_change_feed(spark, table_path(data_dir, "road_changes"), routes,
                                  os.path.join(folder, "out"), os.path.join(folder, "checkpoint"), cells=cells)


def coverage_request_feed(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Coverage requests as a stream: each request's time map appended.

    The route text is parsed once, into a typed route table in the job's
    folder, which every micro-batch then reads.
    """
    folder = out_dir(spark, "coverage-request-feed", dest)
    (routes,) = tables(spark, data_dir, "routes")
    typed = os.path.join(folder, "typed-store")
    if not path_exists(spark, os.path.join(typed, "_SUCCESS")):  # a resumed feed reads the table of its first run
        write_typed_store(routes, typed)
    return feeds.coverage_request_feed(spark, table_path(data_dir, "coverage_requests"),
                                       read_typed_store(spark, typed),
                                       os.path.join(folder, "out"), os.path.join(folder, "checkpoint"))


def selection_requests(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Map clicks as a stream: each session's selection and the coverage request that it stands for.

    The requests are written as a new version after each run of the feed, so
    the map jobs can read them while the next clicks come in.
    """
    folder = out_dir(spark, "selection-requests", dest)
    requests = feeds.selection_feed(spark, table_path(data_dir, "selection_events"), os.path.join(folder, "clicks"),
                                    os.path.join(folder, "checkpoint"))
    store = VersionedStore(spark, os.path.join(folder, "requests"))
    return store.read(store.write_version(requests))


SELECTION_REQUESTS_SQL = f"""
WITH p AS (SELECT session_id, {O.micro_double('lon')} AS x_u, {O.micro_double('lat')} AS y_u, count(*) AS clicks,
                  max(clicked_at) AS last_click FROM selection_events GROUP BY 1, 2, 3),
s AS (SELECT session_id, count(*) FILTER (WHERE clicks % 2 = 1) AS points, max(last_click) AS last_click,
             string_agg('POINT(' || {O.fmt6('x_u')} || ' ' || {O.fmt6('y_u')} || ')', ',' ORDER BY last_click)
                 FILTER (WHERE clicks % 2 = 1) AS texts FROM p GROUP BY 1)
SELECT session_id, points, last_click, coalesce('GEOMETRYCOLLECTION(' || texts || ')', 'GEOMETRYCOLLECTION EMPTY') AS body
FROM s"""


def road_change_windows_feed(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Hourly change counts per area, from the change feed."""
    folder = out_dir(spark, "road-change-windows", dest)
    return feeds.road_change_windows_feed(spark, table_path(data_dir, "road_changes"),
                                          os.path.join(folder, "out"), os.path.join(folder, "checkpoint"))
