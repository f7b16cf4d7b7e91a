"""Join helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timecover.session import workspace_dir

# Largest side shipped whole to every task: at most this many rows, and at
# most this many bytes by the schema's estimated row width.  Beyond either,
# the join shuffles on its key and adaptive execution splits skewed key
# partitions.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def row_width(df: DataFrame) -> int:
    """Estimated bytes per row: Spark's default size of each column type (at least 8)."""
    return max(8, int(df._jdf.schema().defaultSize()))


def broadcast_if_small(df: DataFrame, max_rows: int | None = None,
                       max_bytes: int | None = None) -> tuple[DataFrame, bool]:
    """``(df marked for broadcast, True)`` when a count proves it small, else ``(df, False)``.

    The bound is the smaller of ``max_rows`` and ``max_bytes`` divided by the
    estimated row width, so wide rows get a lower row limit.  Each partition
    is counted where it is and only the counts travel.
    """
    rows = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    size = BROADCAST_MAX_BYTES if max_bytes is None else max_bytes
    limit = min(rows, size // row_width(df))
    if df.count() <= limit:
        return F.broadcast(df), True
    return df, False


def checked_broadcast(df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """``df`` marked for broadcast if it is proven small; otherwise unchanged, to be joined by shuffle."""
    return broadcast_if_small(df, max_rows, max_bytes)[0]


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    For an intermediate that several later steps read: the work behind it
    (such as parsing every line of the route store) runs once, and the lineage
    is cut, so a lost executor reads the written table again.  The table is
    Parquet, so each later step reads only the columns it uses.
    """
    spark = df.sparkSession
    folder = workspace_dir(spark, "intermediate")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def evaluate_once(df: DataFrame, column: str) -> DataFrame:
    """Pin ``column`` to one evaluation per row.

    The optimizer may copy a column's defining expression into every place
    that reads it; for a parsed point array read three or four times that
    means parsing the line text three or four times.  Passing the value
    through a one-element ``explode`` makes it a generator output, which later
    steps read instead of recomputing.
    """
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.explode(F.array(F.col(column))).alias(column))
