"""Whole lines: simplified, and compared with each other.

Both work on a batch of lines at once, as flat arrays of coordinates: a step
that one line needs is taken for all lines of the batch together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

POINTS = "array<struct<x_u:bigint,y_u:bigint>>"
_POINTS_ARROW = pa.list_(pa.struct([("x_u", pa.int64()), ("y_u", pa.int64())]))


def flat_points(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """x and y of all lines' points in a row, and where each line starts (one more entry than lines)."""
    points = column.flatten()
    x, y = (points.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
    return x, y, np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)


def to_segment(x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Distance of points ``p`` to the segments from ``a`` to ``b`` (all places in x and y).

    Points beside the same segment compare by an exact integer, so equally far
    points have equal distances.
    """
    vx, vy, wx, wy = x[b] - x[a], y[b] - y[a], x[p] - x[a], y[p] - y[a]
    length2, along = vx * vx + vy * vy, wx * vx + wy * vy
    beside = np.abs(vx * wy - vy * wx) / np.sqrt(np.maximum(length2, 1))
    ends = np.where(along <= 0, wx * wx + wy * wy, (x[p] - x[b]) ** 2 + (y[p] - y[b]) ** 2)
    return np.where((along > 0) & (along < length2), beside, np.sqrt(ends))


def kept_points(x: np.ndarray, y: np.ndarray, starts: np.ndarray, error: float) -> np.ndarray:
    """Which points the simplified lines keep.

    Between two kept points, the one farthest from their segment is kept if it
    is more than ``error`` away (the earliest, if several are), and both sides
    are looked at again; otherwise all between them go.
    """
    kept = np.zeros(len(x), bool)
    kept[starts[:-1]] = kept[starts[1:] - 1] = True
    p = np.flatnonzero(~kept)
    line = np.searchsorted(starts, p, "right") - 1
    a, b = starts[line], starts[line + 1] - 1
    while len(p):
        far = to_segment(x, y, a, b, p)
        first = np.flatnonzero(np.append(True, a[1:] != a[:-1]))  # points between the same two are neighbours
        run = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(p))))
        most = np.maximum.reduceat(far, first)
        top = np.flatnonzero((far == most[run]) & (most[run] > error))
        top = top[np.append(True, run[top][1:] != run[top][:-1])] if len(top) else top
        split = np.full(len(first), -1)
        split[run[top]] = p[top]
        kept[p[top]] = True
        at = split[run]
        more = (at >= 0) & (p != at)
        p, a, b, at = p[more], a[more], b[more], at[more]
        a, b = np.where(p > at, at, a), np.where(p < at, at, b)
    return kept


def simplified(lines: DataFrame, error: float) -> DataFrame:
    """``lines`` with the points of ``pts`` that a line within ``error`` of the old one needs; other columns stay."""
    others = [c for c in lines.columns if c != "pts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, starts = flat_points(batch.column(len(others)))
            kept = kept_points(x, y, starts, error)
            offsets = np.concatenate([[0], np.cumsum(kept)])[starts].astype(np.int32)
            points = pa.StructArray.from_arrays([pa.array(x[kept]), pa.array(y[kept])], ["x_u", "y_u"])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.ListArray.from_arrays(offsets, points).cast(_POINTS_ARROW)],
                                             [*others, "pts"])

    return lines.select(*others, "pts").mapInArrow(run, StructType([*(lines.schema[c] for c in others), lines.schema["pts"]]))


# ---- lines that go the same way ----------------------------------------------

# Points of line pairs held at once.
POINTS_AT_ONCE = 2_000_000


def _ends_within(lines: DataFrame, reach: int) -> DataFrame:
    """route_a < route_b whose starts, ends and boxes differ by at most ``reach``: the only pairs that can be that close.

    Lines are keyed by the cells of their start and of their end together, so
    the many routes of one start still meet only those with a near end.  A cell
    is four times ``reach`` wide; one side of the join is also entered in the
    next cell where it comes within ``reach`` of it.
    """
    cell = 4 * reach
    pts = F.col("pts")
    first, last = F.get(pts, 0), F.get(pts, F.size(pts) - 1)
    edge = lambda f, c: f(F.transform(pts, lambda p: p[c]))
    narrow = lines.select("route_id", first["x_u"].alias("sx"), first["y_u"].alias("sy"), last["x_u"].alias("ex"), last["y_u"].alias("ey"),
                          edge(F.array_min, "x_u").alias("x1"), edge(F.array_min, "y_u").alias("y1"),
                          edge(F.array_max, "x_u").alias("x2"), edge(F.array_max, "y_u").alias("y2"))
    numbers, keys = ["sx", "sy", "ex", "ey", "x1", "y1", "x2", "y2"], ["kx", "ky", "lx", "ly"]
    at = lambda v: F.floor(v / F.lit(cell)).cast("long")
    a, b = narrow.withColumnRenamed("route_id", "route_a"), narrow.select(F.col("route_id").alias("route_b"), *(F.col(c).alias("b_" + c) for c in numbers))
    for key, c in zip(keys, numbers):
        a = a.withColumn(key, at(F.col(c)))
        b = b.withColumn(key, F.explode(F.sequence(at(F.col("b_" + c) - reach), at(F.col("b_" + c) + reach))))
    gap = lambda x, y: (F.col(x) - F.col("b_" + x)) ** 2 + (F.col(y) - F.col("b_" + y)) ** 2 <= float(reach) ** 2
    near = gap("sx", "sy") & gap("ex", "ey")
    for c in numbers[4:]:
        near = near & (F.abs(F.col(c) - F.col("b_" + c)) <= reach)
    return a.join(b, keys).where((F.col("route_a") < F.col("route_b")) & near).select("route_a", "route_b")


def walking_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Discrete Fréchet distances of pairs of lines (pair, point, x and y); a line may end in repeats of its last point."""
    gap = lambda i, j: np.hypot(a[:, i, 0] - b[:, j, 0], a[:, i, 1] - b[:, j, 1])
    row = [gap(0, 0)]
    for j in range(1, b.shape[1]):
        row.append(np.maximum(row[-1], gap(0, j)))
    for i in range(1, a.shape[1]):
        new = [np.maximum(row[0], gap(i, 0))]
        for j in range(1, b.shape[1]):
            new.append(np.maximum(np.minimum(np.minimum(row[j], row[j - 1]), new[-1]), gap(i, j)))
        row = new
    return row[-1]


def _padded(x: np.ndarray, y: np.ndarray, starts: np.ndarray, lines: np.ndarray) -> np.ndarray:
    size = (starts[lines + 1] - starts[lines])[:, None]
    at = starts[lines][:, None] + np.minimum(np.arange(size.max()), size - 1)
    return np.stack([x[at], y[at]], axis=2).astype(np.float64)


def same_way(lines: DataFrame, reach: int) -> DataFrame:
    """route_a, route_b, distance: pairs of ``lines`` (route_id, pts) at most ``reach`` apart along their whole way."""
    pairs = _ends_within(lines, reach)
    side = lambda k: lines.select(F.col("route_id").alias("route_" + k), F.col("pts").alias("pts_" + k))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [flat_points(batch.column(k)) for k in (2, 3)]
            longest = np.maximum(*(np.diff(starts) for _, _, starts in sides))
            order = np.argsort(longest, kind="stable")
            longest, distance, k = longest[order], np.zeros(len(order)), 0
            while k < len(order):  # lines of like length are compared together
                limit = 2 * longest[k] + 8
                own = order[k:min(np.searchsorted(longest, limit, "right"), k + POINTS_AT_ONCE // limit + 1)]
                distance[own] = walking_distance(*(_padded(*flat, own) for flat in sides))
                k += len(own)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(distance)], ["route_a", "route_b", "distance"])

    schema = StructType([StructField("route_a", LongType()), StructField("route_b", LongType()), StructField("distance", DoubleType())])
    found = pairs.join(side("a"), "route_a").join(side("b"), "route_b").select("route_a", "route_b", "pts_a", "pts_b").mapInArrow(run, schema)
    return found.where(F.col("distance") <= reach)
