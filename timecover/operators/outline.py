"""Convex outlines of point sets of any size, merged from the outlines of their parts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType


def hull(points: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Corners of the convex hull of sorted distinct points, counter-clockwise from the first; points on an edge are none."""
    def chain(points):
        line = []
        for x, y in points:
            while len(line) > 1 and ((line[-1][0] - line[-2][0]) * (y - line[-2][1])
                                     <= (line[-1][1] - line[-2][1]) * (x - line[-2][0])):
                line.pop()
            line.append((x, y))
        return line

    if len(points) < 3:
        return points
    return chain(points)[:-1] + chain(points[::-1])[:-1]


def outlines(points: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, pos, x_u, y_u: the corners of the convex hull around each key's points.

    Corners are numbered counter-clockwise from the one with the least x, then
    the least y.  Each task first reduces every batch of its points to its
    corners, since only these can be corners of the whole; what is brought
    together for one key is as small as its outlines, however many points it has.
    """
    n = len(keys)
    key = itemgetter(*range(n)) if n > 1 else itemgetter(0)
    columns = StructType([*(points.schema[k] for k in keys), StructField("x_u", LongType()), StructField("y_u", LongType())])

    def corners(rows: set[tuple]) -> list[tuple]:
        return [(*own[0][:n], pos, x, y) for own in (list(g) for _, g in groupby(sorted(rows), key=key))
                for pos, (x, y) in enumerate(hull([r[n:] for r in own]), 1)]

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = corners(set(zip(*(c.to_pylist() for c in batch.columns))))
            kept = [c for k, c in enumerate(zip(*found)) if k != n]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(kept, batch.schema.types)], batch.schema.names)

    def merge(table: pa.Table) -> pa.Table:
        found = corners(set(zip(*(c.to_pylist() for c in table.columns))))
        types = [*table.schema.types[:n], pa.int32(), pa.int64(), pa.int64()]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], [*keys, "pos", "x_u", "y_u"])

    parts = points.select(*keys, "x_u", "y_u").mapInArrow(reduce, columns)
    return parts.groupBy(*keys).applyInArrow(
        merge, StructType([*columns.fields[:n], StructField("pos", IntegerType()), *columns.fields[n:]]))
