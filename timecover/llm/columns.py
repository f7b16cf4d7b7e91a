"""Columns computed from whole texts, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from timecover.llm.flat import PIECE_BYTES, pieces, texts

Compute = Callable[[np.ndarray, np.ndarray], Iterable]


def with_text_columns(docs: DataFrame, compute: Compute, fields: list[StructField],
                      keep: list[str] | None = None, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """The columns ``keep`` of every row (``doc_id`` unless given) and ``fields`` computed from ``text``.

    ``compute`` takes the bytes and offsets of some whole texts, of about
    ``piece_bytes`` together, and returns one array per field; a null text
    arrives as an empty one.  A kept column with the name of a new field gives
    way to it.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (["doc_id"] if keep is None else keep) if c.lower() not in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = texts(batch.column(len(kept)))
            for a, b in pieces(offsets, piece_bytes):
                found = compute(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(a, b - a) for k in range(len(kept))), *map(pa.array, found)],
                    [*kept, *(f.name for f in fields)])

    return docs.select(*kept, F.col("text").alias("whole_text")).mapInArrow(
        run, StructType([*(docs.schema[c] for c in kept), *fields]))


def under_private_names(docs: DataFrame, *plain: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with its columns renamed beside copies of the ``plain`` ones, and the columns that undo this.

    Whatever is computed in between can't clash with a column of ``docs``.
    """
    own = docs.select(*(F.col(f"`{c}`").alias(f"own_{k}") for k, c in enumerate(docs.columns)), *plain)
    return own, [F.col(f"own_{k}").alias(c) for k, c in enumerate(docs.columns)]
