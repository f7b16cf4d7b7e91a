"""Scoring documents by how well the rest of the corpus predicts their words.

Stupid backoff: a word's score after its history is the share of the history's
occurrences that this word follows; if the two never meet, the history is
shortened at a price.  A document's own n-grams are subtracted from the counts,
so only other documents speak for it.

The counts are a relation keyed by n-gram hash.  N-grams travel packed: each
slice of documents sends its distinct n-grams, sorted and grouped by hash
range, and gets their corpus counts back in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from timecover.llm.flat import mix, pieces, prefix_hashes, span_hashes, texts, words
from timecover.llm.work import written
from timecover.sources.tables import table_path

ORDER = 2
BACKOFF = 0.4
# Bytes of text per slice of documents and per range of hashes.
SLICE_BYTES = 12_000_000
RANGE_BYTES = 48_000_000


def pack(values: np.ndarray) -> bytes:
    """Sorted or small 64-bit values, as compressed planes of the bytes of their differences."""
    steps = np.diff(values, prepend=np.uint64(0)).astype("<u8")
    return zstandard.ZstdCompressor().compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8")[:, 0], dtype=np.uint64)


class Slice:
    """Word and n-gram hashes of some documents: ``grams[k]`` holds each word's n-gram of ``k + 1`` words."""

    def __init__(self, rows: list[bytes], order: int) -> None:
        column = pa.array(rows, pa.large_binary())
        data, offsets = texts(column)
        found, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for a, b in pieces(offsets):
            own = data[offsets[a]:offsets[b]]
            starts, ends, before = words(own, offsets[a:b + 1] - offsets[a])
            found.append(span_hashes(prefix_hashes(own), starts, ends))
            counts.append(np.diff(before))
        self.n_words = np.concatenate(counts)
        self.text = np.repeat(np.arange(len(rows)), self.n_words)
        place = np.arange(len(self.text)) - np.repeat(np.cumsum(self.n_words) - self.n_words, self.n_words)
        self.grams, self.whole = [np.concatenate(found)], [place >= 0]
        for k in range(1, order):
            last = self.grams[-1]
            self.grams.append(mix(np.append(np.uint64(0), last[:-1])[:len(last)] * np.uint64(31) + self.grams[0]))
            self.whole.append(place >= k)

    def distinct(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(self.grams[k][self.whole[k]], return_counts=True)


def _slices(docs: DataFrame, n_slices: int) -> DataFrame:
    """Rows of ``docs`` gathered in ``n_slices`` slices by a hash of the whole row, texts compressed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor().compress
        for batch in batches:
            packed = [press(text.as_buffer()) for text in batch.column(2).fill_null("").cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(packed, pa.binary())],
                                             ["slice", "doc_id", "packed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_slices)).alias("slice")
    return docs.select(place, "doc_id", "text").mapInArrow(run, f"slice long, doc_id {kind}, packed binary").groupBy(
        "slice").agg(F.collect_list(F.struct("doc_id", "packed")).alias("rows"))


def _opened(rows: pa.Scalar, order: int) -> Slice:
    press = zstandard.ZstdDecompressor().decompress
    return Slice([press(row["packed"]) for row in rows.as_py()], order)


def _counted(slices: DataFrame, order: int, n_ranges: int) -> DataFrame:
    """For each slice, order and hash range: the corpus counts of the slice's n-grams there, in hash order."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, rows in zip(batch.column(0).to_pylist(), batch.column(1)):
                own, out = _opened(rows, order), []
                for k in range(order):
                    grams, counts = own.distinct(k)
                    borders = np.array([(r << 64) // n_ranges for r in range(n_ranges)], np.uint64)
                    cuts = np.append(np.searchsorted(grams, borders), len(grams)).tolist()
                    out += [(number, k, r, pack(grams[a:b]), pack(counts[a:b].astype(np.uint64)))
                            for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                if out:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out))),
                                                     ["slice", "k", "part", "grams", "counts"])

    def answer(group: pa.Table) -> pa.Table:
        grams = [unpack(g) for g in group.column("grams").to_pylist()]
        counts = [unpack(c) for c in group.column("counts").to_pylist()]
        _, at = np.unique(np.concatenate(grams), return_inverse=True)
        total = np.bincount(at, np.concatenate(counts)).astype(np.uint64)
        ends = np.cumsum(list(map(len, grams)))
        sent = [pack(total[at[a:b]]) for a, b in zip([0, *ends[:-1]], ends)]
        return pa.table({"slice": group.column("slice"), "k": group.column("k"), "part": group.column("part"),
                         "totals": pa.array(sent, pa.binary()),
                         "mass": pa.array([int(total.sum())] * len(sent), pa.int64())})

    asked = slices.mapInArrow(ask, "slice long, k long, part long, grams binary, counts binary")
    return asked.groupBy("k", "part").applyInArrow(answer, "slice long, k long, part long, totals binary, mass long")


def score(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` (natural log, summed) and ``mean_log_score`` of every row.

    Counts come from all other rows of ``docs``.  A word found in no other row
    counts as found once in the whole corpus.  Texts without words (or null)
    have score 0 and a null mean; repeated rows speak for each other.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = _slices(docs, 1 + size // SLICE_BYTES)
    counted = written(_counted(slices, order, 1 + size // RANGE_BYTES), "gram-counts")
    n_all = counted.where("k = 0").groupBy("part").agg(F.max("mass").alias("mass")).agg(F.sum("mass")).first()[0] or 0
    answers = counted.groupBy("slice").agg(F.collect_list(F.struct("k", "part", "totals")).alias("answers"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sent in zip(batch.column(0), batch.column(1).to_pylist()):
                own = _opened(rows, order)
                sent = sorted(sent or [], key=lambda a: (a["k"], a["part"]))
                elsewhere = []
                for k in range(order):
                    grams, _ = own.distinct(k)
                    totals = np.concatenate([np.zeros(0, np.uint64), *(unpack(a["totals"]) for a in sent if a["k"] == k)])
                    used = np.flatnonzero(own.whole[k])
                    at = np.searchsorted(grams, own.grams[k][used])
                    _, mine, times = np.unique(own.text[used] * max(1, len(grams)) + at, return_inverse=True,
                                               return_counts=True)
                    left = np.zeros(len(own.text))
                    left[used] = totals[at].astype(np.float64) - times[mine]
                    elsewhere.append(left)
                n_others = n_all - own.n_words[own.text]
                value = np.log(np.maximum(elsewhere[0], 1) / np.maximum(n_others, 1))
                for k in range(1, order):
                    history = np.append(0, elsewhere[k - 1][:-1])[:len(value)]
                    met = (elsewhere[k] > 0) & own.whole[k]
                    value = np.where(met, np.log(np.where(met, elsewhere[k], 1) / np.maximum(history, 1)),
                                     value + np.log(BACKOFF) * own.whole[k])
                total = np.bincount(own.text, value, len(own.n_words))
                yield pa.RecordBatch.from_arrays(
                    [rows.values.field("doc_id"), pa.array(own.n_words), pa.array(total),
                     pa.array(total / np.maximum(own.n_words, 1), mask=own.n_words == 0)],
                    ["doc_id", "n_words", "log_score", "mean_log_score"])

    return slices.join(answers, "slice", "left").select("rows", "answers").mapInArrow(run, StructType([
        docs.schema["doc_id"], StructField("n_words", LongType()), StructField("log_score", DoubleType()),
        StructField("mean_log_score", DoubleType())]))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the other documents predict each document's words, by stupid backoff over word pairs."""
    return score(spark.read.parquet(table_path(data_dir, "documents")))
