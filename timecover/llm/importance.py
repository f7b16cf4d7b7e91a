"""Selecting documents that read like good text, by importance resampling.

Two bag-of-n-gram models over hashed words and word pairs are counted: one of
target texts (labelled good), one of all texts.  The log ratio of their
probabilities is a document's importance weight.  Gumbel noise added to it
turns taking the highest keys into sampling without replacement in proportion
to the weights.

A few insults hardly change the weight of a long text.  So words are also
counted by document, in texts labelled toxic and in the others; documents with
enough words that are typical of toxic texts are never selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from timecover.llm.columns import under_private_names, with_text_columns
from timecover.llm.flat import mix, pieces, prefix_hashes, span_hashes, texts, words
from timecover.llm.work import written
from timecover.sources.tables import table_path

BUCKET_BITS = 16
# Labelled rows that name target texts: at most this many, chosen by a hash of doc_id.
LABELLED_ROWS = 40_000
# Pseudo-counts per bucket that pull the target model towards the model of all texts where it has seen little.
PRIOR = 30.0
# Selected beyond the labelled share of good documents, so that noise near the border costs few good ones.
SPARE_SHARE = 0.015
# Pseudo-documents behind each word's toxic ratio; a higher number asks for more labelled texts with the word.
TOXIC_PRIOR = 10.0
# Standard deviations by which a word must be more frequent in toxic texts than chance explains.
TOXIC_DEVIATIONS = 4.0
# Least log ratio of such a word.
TOXIC_RATIO = 1.0
# Sum of log ratios over a document's different words from which it counts as toxic.
TOXIC_LIMIT = 3.0

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words, and the text each belongs to."""
    lower = _LOWER[data]
    starts, ends, before = words(lower, offsets)
    return span_hashes(prefix_hashes(lower), starts, ends), np.repeat(np.arange(len(offsets) - 1), np.diff(before))


def buckets(single: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of words and neighbouring word pairs, and the text each belongs to."""
    inner = text[1:] == text[:-1]
    pair = mix(single[:-1] * np.uint64(31) + single[1:])[inner]
    return ((np.concatenate([single, pair]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64),
            np.concatenate([text, text[1:][inner]]))


def summed(weights: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Sum of the ``weights`` of each of ``n`` texts, as floats even if there are no weights at all."""
    return np.bincount(text, weights=weights, minlength=n).astype(np.float64)


@dataclass
class ImportanceModel:
    """Log probability ratio of target and raw text per bucket, the share of documents to select, and toxic words.

    ``toxic_words`` are sorted hashes, each with its log ratio in ``toxic_ratio``.
    """

    ratio: np.ndarray
    share: float
    toxic_words: np.ndarray
    toxic_ratio: np.ndarray

    def weights(self, data: np.ndarray, offsets: np.ndarray) -> list:
        """Log importance weight of each text, null for a text without words, and the sum over its toxic words."""
        single, of_word = word_hashes(data, offsets)
        bucket, text = buckets(single, of_word)
        n = len(offsets) - 1
        total = summed(self.ratio[bucket], text, n)
        return [pa.array(total, mask=np.bincount(text, minlength=n) == 0), self.toxic_sums(single, of_word, n)]

    def toxic_sums(self, single: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
        """Sum of the log ratios of each text's different toxic words."""
        size = len(self.toxic_words)
        if not size:
            return np.zeros(n)
        at = np.minimum(np.searchsorted(self.toxic_words, single), size - 1)
        hit = self.toxic_words[at] == single
        once = np.unique(text[hit] * size + at[hit])
        return summed(self.toxic_ratio[once % size], once // size, n)


def toxic_words(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and log ratios of the words typical of toxic texts; ``labelled`` has ``text`` and ``is_toxic``.

    A word counts once per text, and in toxic texts at most once per different
    word before it: copies of one toxic text repeat its words in the same
    places and so don't make them typical.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = texts(batch.column(0))
            toxic = np.asarray(batch.column(1)) == 1
            for a, b in pieces(offsets):
                single, text = word_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                before = np.where(np.diff(text, prepend=-1) > 0, 0, np.roll(single.view(np.int64), 1))
                rows = pd.DataFrame({"word": single.view(np.int64), "before": before, "text": text,
                                     "toxic": toxic[a:b][text]})
                per_text = rows.drop_duplicates(["word", "text"]).groupby("word")["toxic"].agg(["size", "sum"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(per_text.index.to_numpy(np.int64)), pa.nulls(len(per_text), pa.int64()),
                     *(pa.array(per_text[c].to_numpy(np.int64)) for c in ("size", "sum"))], names)
                places = rows[rows["toxic"]].drop_duplicates(["word", "before"])
                none = pa.array(np.zeros(len(places), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(places[c].to_numpy(np.int64)) for c in ("word", "before")), none, none], names)

    names = ["word", "before", "n", "n_toxic"]
    n, n_toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("is_toxic"), F.lit(0))).first()
    if not 0 < n_toxic < n:
        return np.zeros(0, np.uint64), np.zeros(0)
    share = n_toxic / n
    counts = labelled.select("text", "is_toxic").mapInArrow(run, ", ".join(f"{c} long" for c in names)).groupBy(
        "word", "before").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")).groupBy("word").agg(
        F.least(F.sum("n_toxic"), F.count("before")).alias("toxic"), (F.sum("n") - F.sum("n_toxic")).alias("clean"))
    by_chance = (F.col("toxic") + F.col("clean")) * share
    ratio = (F.log((F.col("toxic") + TOXIC_PRIOR * share) / n_toxic)
             - F.log((F.col("clean") + TOXIC_PRIOR * (1 - share)) / (n - n_toxic)))
    typical = counts.where(F.col("toxic") - by_chance >= TOXIC_DEVIATIONS * F.sqrt(by_chance + 0.3)).select(
        "word", ratio.alias("ratio")).where(F.col("ratio") >= TOXIC_RATIO).toPandas()
    hashes = typical["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], typical["ratio"].to_numpy(float)[order]


def fit(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> ImportanceModel:
    """Count both models in one pass over ``docs``, and toxic words in its labelled rows.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (0 or 1; a null label
    or id doesn't count).  Target texts are labelled good and not toxic.  Counts
    of raw text cover every document.  The share to select is that of good
    documents, toxic ones included, since these are taken out of the selected
    ones afterwards.  Without target texts all weights are 0 and every document
    with words is selected, unless it counts as toxic.
    """
    usable = labels.dropna(subset=["doc_id", "quality", "toxic"]).groupBy("doc_id").agg(
        F.min(((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int")).alias("is_target"),
        F.min((F.col("quality") == 1).cast("int")).alias("is_good"),
        F.max((F.col("toxic") == 1).cast("int")).alias("is_toxic"))
    sample = written(usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows), "labelled")
    n_labelled, n_good, n_target = sample.agg(
        F.count("*"), F.sum("is_good"), F.coalesce(F.sum("is_target"), F.lit(0))).first()
    size = 1 << BUCKET_BITS
    marked = docs.select("doc_id", "text").join(F.broadcast(sample.where("is_target = 1")), "doc_id", "left")
    toxic = toxic_words(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            data, offsets = texts(batch.column(0))
            wanted = np.asarray(batch.column(1).fill_null(0)) == 1
            for a, b in pieces(offsets):
                bucket, text = buckets(*word_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]))
                raw += np.bincount(bucket, minlength=size)
                target += np.bincount(bucket[wanted[a:b][text]], minlength=size)
        used = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(raw[used]), pa.array(target[used])],
                                         ["bucket", "raw", "target"])

    counts = marked.select("text", "is_target").mapInArrow(run, "bucket long, raw long, target long").groupBy(
        "bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    raw, target = np.full(size, 0.1), np.zeros(size)
    raw[counts["bucket"]] += counts["raw"]
    target[counts["bucket"]] = counts["target"]
    if not n_target:
        return ImportanceModel(np.zeros(size), 1.0, *toxic)
    raw /= raw.sum()
    ratio = np.log((target + PRIOR * size * raw) / (target.sum() + PRIOR * size)) - np.log(raw)
    return ImportanceModel(ratio, min(1.0, n_good / n_labelled + SPARE_SHARE), *toxic)


def kth_largest(values: DataFrame, column: str, k: int) -> int | None:
    """The k-th largest integer of ``column``; None if there are fewer.

    Counts per interval narrow the range by a factor of 4096 a pass, so neither
    a global sort nor one task sees all rows.
    """
    low, high = values.agg(F.min(column), F.max(column)).first()
    if low is None or k < 1:
        return None
    while low < high:
        width = (high - low) // 4096 + 1
        part = F.floor((F.col(column) - F.lit(low)) / F.lit(width)).cast("long")
        counts = values.where(F.col(column).between(low, high)).groupBy(part.alias("part")).count().collect()
        for part, n in sorted(((r["part"], r["count"]) for r in counts), reverse=True):
            if n >= k:
                low, high = low + part * width, min(high, low + (part + 1) * width - 1)
                break
            k -= n
        else:
            return None
    return low


def _keyed(docs: DataFrame, model: ImportanceModel, keep: list[str], seed: int) -> DataFrame:
    """``keep`` columns, ``log_weight``, ``toxic_weight`` and ``sample_key`` (weight plus Gumbel noise, in millionths)."""
    weighed = with_text_columns(docs, model.weights, [StructField("log_weight", DoubleType()),
                                                      StructField("toxic_weight", DoubleType())], keep)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    return weighed.withColumn("sample_key", F.round((F.col("log_weight") - F.log(-F.log(uniform))) * 1e6).cast("long"))


def _threshold(keys: DataFrame, share: float) -> int | None:
    return kth_largest(keys.where("sample_key is not null"), "sample_key", round(share * keys.count()))


def _is_selected(least: int | None) -> Column:
    high = F.col("sample_key").isNotNull() if least is None else F.coalesce(F.col("sample_key") >= least, F.lit(False))
    return high & (F.col("toxic_weight") < TOXIC_LIMIT)


def resample(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id``, ``log_weight``, ``toxic_weight``, ``sample_key`` and ``selected`` of every row.

    The ``selected`` rows have the highest keys, as many as the model's share of
    all rows asks for, without those that count as toxic; rows that tie for the
    last place are all selected, and so are all rows with words if there are
    fewer.  Null and word-free texts have no weight and are never selected.
    """
    model = fit(docs, labels)
    keys = written(_keyed(docs, model, ["doc_id"], seed), "sample-keys")
    return keys.withColumn("selected", _is_selected(_threshold(keys, model.share)))


def keep_good(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that ``resample`` selects, with all their columns."""
    model = fit(docs, labels)
    least = _threshold(written(_keyed(docs, model, ["doc_id"], seed), "sample-keys"), model.share)
    own, restored = under_private_names(docs, "doc_id", "text")
    keyed = _keyed(own, model, [c for c in own.columns if c != "text"], seed)
    return keyed.where(_is_selected(least)).select(*restored)


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight, sampling key and decision for every document, against the documents labelled good."""
    docs, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    return resample(docs, labels)
