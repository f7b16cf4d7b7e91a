"""Structured Streaming jobs: road changes and coverage requests as feeds.

Each job reads a file source with a declared schema, keeps its progress in a
checkpoint folder, and writes each micro-batch to its own output folder
(``batch_id=<n>``) with overwrite.  A batch replayed after a failure rewrites
the same folder, so the output never holds a batch twice, and the checkpoint
makes a restart pick up exactly where the last committed batch ended.
Repeated deliveries are dropped however late they come: the ids a feed has
answered are kept in a small table of their own, beside its output.  Nothing is
dropped for coming late or in another order, so a feed ends with the rows that
the batch job gives for the same data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecover.operators import spatial as SP
from timecover.operators.common import materialize
from timecover.operators.coverage import coverage_map
from timecover.operators.selection import clicks_per_point, selection_requests
from timecover.plans.road_jobs import changes_in_windows, hourly_counts
from timecover.schema import TABLES
from timecover.sources.requests import request_points
from timecover.sources.roads import valid_changes
from timecover.sources.routes import valid_routes
from timecover.sources.tables import path_exists
from timecover.functions import wkt as W


# Files taken by one micro-batch.  Each batch reads the stored side once, so a
# feed that has many files waiting takes them together.
MAX_FILES = 1000


def file_stream(spark: SparkSession, path: str, schema, max_files: int = MAX_FILES) -> DataFrame:
    """A Parquet file source over a folder, or over one file by way of a glob on its name."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    parent, name = os.path.split(path.rstrip("/"))
    return reader.option("basePath", parent).parquet(os.path.join(parent, name[:-1] + "[" + name[-1] + "]"))


def _run(stream: DataFrame, process, checkpoint: str, available_now: bool = True, query_name: str | None = None):
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def _batch_folder(out: str, batch_id: int) -> str:
    return os.path.join(out, f"batch_id={batch_id}")


def _batch_writer(out: str, compute):
    def process(batch: DataFrame, batch_id: int) -> None:
        compute(batch).write.mode("overwrite").parquet(_batch_folder(out, batch_id))
    return process


def _once_per_key(out: str, key: str, compute):
    """A batch writer that gives ``compute`` one row per ``key`` that no other batch has answered.

    The batch's new ids are written first.  A batch that stops half-way is
    replayed under the same number, and then doesn't count its own ids as known.
    """
    ids = out + "-ids"

    def process(batch: DataFrame, batch_id: int) -> None:
        known = _read_out(batch.sparkSession, ids, f"{key} bigint").where(F.col("batch_id") != batch_id)
        new = materialize(batch.dropDuplicates([key]).join(known.select(key), key, "left_anti"))
        new.select(key).write.mode("overwrite").parquet(_batch_folder(ids, batch_id))
        compute(new).write.mode("overwrite").parquet(_batch_folder(out, batch_id))
    return process


def _read_out(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The finished files of all batches, with ``batch_id``; none yet is an empty table."""
    if not path_exists(spark, out):
        return spark.createDataFrame([], schema + ", batch_id bigint")
    return spark.read.schema(schema + ", batch_id bigint").parquet(out)


def road_change_feed(spark: SparkSession, changes_path: str, routes: DataFrame | None, out: str, checkpoint: str,
                     max_files: int = MAX_FILES, available_now: bool = True, cells: DataFrame | None = None) -> DataFrame:
    """Stream road changes, count stored routes near each, append the counts.

    ``routes`` is the raw route store (static).  Its segments are written
    once to the shared checkpoint folder for the life of the stream; each
    micro-batch joins only its new changes against them, and a lost executor
    reads the written segments back instead of parsing the route text again.
    Their cells aren't written: a long route crosses far more cells than it
    has segments.  ``cells`` is a stored cell index of the routes
    (``spatial.read_cell_index``); when given, ``routes`` is not read.
    Returns the appended result table.
    """
    segments = materialize(SP.segments(valid_routes(routes), ["route_id"])) if cells is None else None

    def hits(batch: DataFrame) -> DataFrame:
        ch = batch.where(W.is_line(F.col("wkt"))).withColumn("pts", W.line_points(F.col("wkt")))
        pairs = SP.near_pairs(segments, SP.segments(ch, ["change_id"]), cells=cells)
        counts = pairs.groupBy("change_id").agg(F.count(F.lit(1)).alias("hits"))
        return ch.select("change_id").distinct().join(counts, "change_id", "left").select(
            "change_id", F.coalesce("hits", F.lit(0)).cast("long").alias("hits"))

    changes = file_stream(spark, changes_path, TABLES["road_changes"], max_files)
    _run(changes, _once_per_key(out, "change_id", hits), checkpoint, available_now)
    return _read_out(spark, out, "change_id bigint, hits bigint").select("change_id", "hits")


def coverage_request_feed(spark: SparkSession, requests_path: str, routes: DataFrame, out: str, checkpoint: str,
                          max_files: int = MAX_FILES, available_now: bool = True) -> DataFrame:
    """Stream coverage requests and append each request's time map.

    ``routes`` holds usable routes with sx_u, sy_u, ex_u, ey_u and seconds:
    best a typed route table, so each micro-batch scans five numeric columns
    and a lost executor re-reads Parquet instead of re-parsing route text.
    """
    ends = routes.select("sx_u", "sy_u", "ex_u", "ey_u", "seconds")

    def maps(batch: DataFrame) -> DataFrame:
        return coverage_map(request_points(batch), ends)

    s = file_stream(spark, requests_path, TABLES["coverage_requests"], max_files)
    _run(s, _once_per_key(out, "request_id", maps), checkpoint, available_now)
    return _read_out(spark, out, "request_id bigint, x_u bigint, y_u bigint, seconds double").select(
        "request_id", "x_u", "y_u", "seconds")


def road_change_windows_feed(spark: SparkSession, changes_path: str, out: str, checkpoint: str,
                             max_files: int = MAX_FILES, available_now: bool = True) -> DataFrame:
    """Hourly change counts per area from the feed.

    A change counts in the UTC hour of its changed_at only if it arrived
    before that hour's end plus one hour (the lateness limit).  Its own two
    times decide that, so each batch appends the changes it counts with their
    window, and the table counts each change once, in whatever order they came.
    """
    def counted(batch: DataFrame) -> DataFrame:
        return changes_in_windows(batch.where(W.is_line(F.col("wkt"))))

    changes = file_stream(spark, changes_path, TABLES["road_changes"], max_files)
    _run(changes, _batch_writer(out, counted), checkpoint, available_now)
    return hourly_counts(_read_out(spark, out, "change_id bigint, area_id bigint, window_start timestamp"))


def selection_feed(spark: SparkSession, clicks_path: str, out: str, checkpoint: str, max_files: int = MAX_FILES,
                   available_now: bool = True) -> DataFrame:
    """Map clicks as a stream: each session's selection, as the coverage request that it stands for.

    A click toggles its point, so a point is selected after an odd number of
    clicks, and its latest click is the one that selected it.  Each batch
    therefore appends only click counts and latest times per point, which add
    up to the same selection however the clicks were split or ordered.
    """
    clicks = file_stream(spark, clicks_path, TABLES["selection_events"], max_files)
    _run(clicks, _batch_writer(out, clicks_per_point), checkpoint, available_now)
    return selection_requests(_read_out(
        spark, out, "session_id bigint, x_u bigint, y_u bigint, clicks bigint, last_click timestamp"))
