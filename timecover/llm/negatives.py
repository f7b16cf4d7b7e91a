"""Hard negatives for training embeddings: rows of another label that are almost as close as a positive.

For every anchor, the positives' scores are upper limits of windows that overlap:
a row may be a negative of several.  The limits also cut the scores into slots
that don't overlap.  Each task keeps the best few rows per anchor and slot, so
one comparison serves all windows; merging the slots from the lowest up then
gives every window's best rows.

Anchors are compared with all rows in blocks: each block of anchors meets each
share of the rows in one group of bounded size, as a matrix product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timecover.llm.work import written

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# A negative has at least this many hundredths of the positive's score, and at most all of it.
LEAST_SHARE = 80

BLOCK_ROWS = 16384
# Scores held at once: bounds a task's working arrays to some tens of megabytes.
SCORES_AT_ONCE = 1_000_000

FOUND = pa.schema([("anchor_id", pa.int64()), ("slot", pa.int32()), ("score", pa.int64()), ("vec_id", pa.int64())])


def usable(rows: DataFrame) -> DataFrame:
    """vec_id, label, embedding of rows that have all three, without a null or a number in the vector that isn't finite."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.select("vec_id", "label", "embedding").dropna().where(finite)


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of scaled integers; shorter ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(
        vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    # Products of vectors shorter than 2^12 are below 2^24, which single precision holds exactly.
    return out if np.einsum("ij,ij->i", out, out).max(initial=0) >= 2 ** 24 else out.astype(np.float32)


def best(found: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` columns (anchor, slot, score, id) of each anchor and slot: higher scores first, then smaller ids."""
    found = found[:, np.lexsort((found[3], -found[2], found[1], found[0]))]
    new = np.append(True, np.any(found[:2, 1:] != found[:2, :-1], axis=0))[:found.shape[1]]
    return found[:, np.arange(found.shape[1]) - np.flatnonzero(new)[np.cumsum(new) - 1] < n]


def _closest(scores: np.ndarray, candidates: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row and slot (always 0) of the candidates with the highest scores, ties included."""
    if scores.shape[1] > POSITIVES:
        ranked = np.where(candidates, scores, -np.inf)
        candidates = candidates & (scores >= np.partition(ranked, -POSITIVES, axis=1)[:, -POSITIVES, None])
    anchor, row = np.nonzero(candidates)
    return anchor, row, np.zeros(len(anchor), np.int64)


def _in_windows(scores: np.ndarray, candidates: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row and slot of the candidates that any window can hold; slot k lies below k + 1 of the limits."""
    # A negative limit has no window: a share of it would be more than all of it.
    lowest = np.where(limits >= 0, limits, np.inf).min(axis=1, keepdims=True)
    anchor, row = np.nonzero(candidates & (scores <= limits.max(axis=1, keepdims=True))
                             & (100.0 * scores >= LEAST_SHARE * lowest))
    return anchor, row, (limits[anchor] >= scores[anchor, row][:, None]).sum(axis=1) - 1


def nearest_rows(anchors: DataFrame, rows: DataFrame, same_label: bool) -> DataFrame:
    """anchor_id, slot, score, vec_id: for each anchor and slot the best rows of all.

    ``anchors`` have ``limits`` besides the columns of ``usable``.  With
    ``same_label`` they are compared with other rows of their label, in one
    slot; otherwise with rows of other labels, in the slots between the limits.
    """
    blocks, shares = (max(1, -(-df.count() // BLOCK_ROWS)) for df in (anchors, rows))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("block", place(blocks)).withColumn("share", each(shares))
    right = rows.withColumn("share", place(shares)).withColumn("block", each(blocks))

    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros((4, 0), np.int64)]
        if len(anchors) and len(rows):
            vectors = [t["embedding"].combine_chunks() for t in (anchors, rows)]
            width = max(v.value_lengths().to_numpy(zero_copy_only=False).max() for v in vectors)
            a, b = (matrix(v, width) for v in vectors)
            ids, labels, row_ids, row_labels = (t[c].to_numpy() for t in (anchors, rows) for c in ("vec_id", "label"))
            limits = np.array([own + [-np.inf] * (POSITIVES - len(own)) for own in anchors["limits"].to_pylist()], np.float64)
            step = max(1, SCORES_AT_ONCE // len(rows))
            for k in range(0, len(anchors), step):
                own = slice(k, k + step)
                candidates = (labels[own, None] == row_labels) == same_label
                if same_label:
                    candidates &= ids[own, None] != row_ids
                scores = a[own] @ b.T
                anchor, row, slot = (_closest if same_label else _in_windows)(scores, candidates, limits[own])
                found.append(best(np.stack([ids[own][anchor], slot, scores[anchor, row].astype(np.int64), row_ids[row]]),
                                  max(POSITIVES, NEGATIVES)))
        return pa.Table.from_arrays([pa.array(c).cast(t) for c, t in zip(np.concatenate(found, axis=1), FOUND.types)], schema=FOUND)

    found = left.groupBy("block", "share").cogroup(right.groupBy("block", "share")).applyInArrow(
        compare, "anchor_id long, slot int, score long, vec_id long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= (POSITIVES if same_label else NEGATIVES)).drop("place")


def hard_negatives(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor and each of its positives, the closest rows of other labels within the positive's window.

    Scores are inner products of the vectors' components times 256, rounded
    down.  An anchor's positives are its 5 best other rows of its label; a
    positive's negatives are the 5 best rows of other labels with 80 to 100
    percent of its score.  Higher scores come first, ties by smaller id.
    Columns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without id, label or vector, or with a null or infinite component, take
    no part.  Vectors of different lengths are compared as if the shorter one
    ended in zeros.  An anchor whose id is repeated is taken once, as the row
    with the smallest label and vector.
    """
    rows = usable(rows)
    anchors = written(rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
                      .select("vec_id", "row.*", F.array().cast("array<double>").alias("limits")), "anchors")
    positives = written(nearest_rows(anchors, rows, True), "positives")
    limits = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.col("score").cast("double")).alias("limits"))
    slots = nearest_rows(anchors.drop("limits").join(limits, "vec_id"), rows, False)

    entry = F.struct("slot", (-F.col("score")).alias("below"), "vec_id")
    candidates = slots.groupBy("anchor_id").agg(F.collect_list(entry).alias("candidates"))
    # Slot k's window also holds the slots under it, so windows are built from the last slot up.
    merged = lambda known, k: F.slice(F.array_sort(F.concat(known, F.transform(
        F.filter("candidates", lambda c: c["slot"] == k), lambda c: F.struct(c["below"], c["vec_id"])))), 1, NEGATIVES)
    empty = F.array().cast("array<array<struct<below:bigint,vec_id:bigint>>>")
    none = F.array().cast("array<struct<below:bigint,vec_id:bigint>>")
    windows = F.aggregate(F.array(*map(F.lit, reversed(range(POSITIVES)))), empty, lambda built, k: F.concat(
        built, F.array(merged(F.coalesce(F.get(built, F.size(built) - 1), none), k))))
    slot = F.count(F.lit(1)).over(Window.partitionBy("anchor_id").orderBy(F.desc("score"))) - 1
    found = positives.withColumn("slot", slot.cast("int")).join(candidates.select("anchor_id", windows.alias("windows")), "anchor_id")
    found = found.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                         F.posexplode(F.get("windows", POSITIVES - 1 - F.col("slot"))).alias("at", "negative"))
    return found.where(LEAST_SHARE * F.col("positive_score") <= -100 * F.col("negative.below")).select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"),
        "positive_score", (-F.col("negative.below")).alias("negative_score"))
