"""Language identification with hyperdimensional letter vectors.

Every letter has a random vector of +1 and -1.  Three letters in a row are
bound into one vector: the first letter's vector shifted by two places, times
the second's shifted by one, times the third's.  The sum of these over a text
is its profile; the sum over many texts of a language is the language's
prototype.  A text gets the language whose prototype has the largest cosine
with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from timecover.llm.columns import under_private_names, with_text_columns
from timecover.llm.flat import pieces, texts
from timecover.sources.tables import table_path

DIMENSIONS = 1024
# Letter classes: 0 is everything but letters, 1 to 26 are a to z, other letters share the rest by code point.
CLASSES = 64
# Bytes of texts profiled at once: each takes well over a hundred bytes of working arrays.
PIECE_BYTES = 500_000
# Letter triples whose vectors are made at once.
BOUND_TOGETHER = 2000
UNKNOWN = "und"
# About the cosine that two unrelated profiles have by chance; a text below it is in none of the languages.
LEAST_SCORE = DIMENSIONS ** -0.5


@cache
def _classes() -> np.ndarray:
    """The letter class of every code point; capital letters count as small ones."""
    out = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        if chr(code).isalpha():
            small = ord(chr(code).lower()[0])
            out[code] = small - 96 if 97 <= small <= 122 else 27 + small % (CLASSES - 27)
    return out


@cache
def _letters() -> np.ndarray:
    return np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (CLASSES, DIMENSIONS))


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all letter triples (a text's ends count as non-letters) and the text each belongs to."""
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    lengths = np.diff(np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets])
    text = np.repeat(np.arange(len(lengths)), lengths)
    line = np.zeros(len(codes) + len(lengths) + 1, np.int64)
    line[np.arange(len(codes)) + text + 1] = _classes()[codes]
    middle = np.arange(len(codes)) + text + 1
    a, b, c = line[middle - 1], line[middle], line[middle + 1]
    wanted = (b > 0) | ((a > 0) & (c > 0))
    return ((a * CLASSES + b) * CLASSES + c)[wanted], text[wanted]


def bound(codes: np.ndarray) -> np.ndarray:
    """The vector of each letter triple."""
    letters = _letters()
    return (np.roll(letters, 2, axis=1)[codes // CLASSES**2] * np.roll(letters, 1, axis=1)[codes // CLASSES % CLASSES]
            * letters[codes % CLASSES]).astype(np.float32)


def profiles(group: np.ndarray, codes: np.ndarray, n: int) -> np.ndarray:
    """Sum of the triples' vectors for each of ``n`` groups."""
    used, at = np.flatnonzero(np.bincount(codes, minlength=CLASSES**3)), np.zeros(CLASSES**3, np.int64)
    at[used] = np.arange(len(used))
    counts = np.bincount(group * len(used) + at[codes], minlength=n * len(used)).reshape(n, len(used))
    out = np.zeros((n, DIMENSIONS), np.float32)
    for k in range(0, len(used), BOUND_TOGETHER):
        out += counts[:, k:k + BOUND_TOGETHER].astype(np.float32) @ bound(used[k:k + BOUND_TOGETHER])
    return out


def fit(docs: DataFrame) -> dict[str, np.ndarray]:
    """Prototype of each non-null ``lang`` of ``docs``, as a unit vector, from all its texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names, lang = np.unique(np.array(batch.column(0).to_pylist(), object).astype(str), return_inverse=True)
            data, offsets = texts(batch.column(1))
            for a, b in pieces(offsets, PIECE_BYTES):
                codes, text = grams(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                for name, vector in zip(names.tolist(), profiles(lang[a:b][text], codes, len(names))):
                    sums[name] = sums.get(name, 0) + vector.astype(np.float64)
        for name, vector in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * DIMENSIONS), pa.array(np.arange(DIMENSIONS)),
                                              pa.array(vector)], ["lang", "place", "value"])

    parts = docs.where("lang is not null and text is not null").select("lang", "text").mapInArrow(
        run, "lang string, place long, value double")
    table = parts.groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas()
    prototypes = {name: own.sort_values("place")["value"].to_numpy() for name, own in table.groupby("lang")}
    return {name: v / np.linalg.norm(v) for name, v in sorted(prototypes.items()) if v.any()}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (``doc_id`` unless given), ``lang_pred`` and ``score`` of every row.

    ``score`` is the cosine with the nearest prototype, at least 0.  A null
    text, one without letters, or any text when there are no prototypes gets
    ``und`` and 0.  The smaller name wins a tie.
    """
    names = np.array([*prototypes, UNKNOWN], object)
    table = np.stack([*prototypes.values(), np.zeros(DIMENSIONS)]).astype(np.float32)[:max(1, len(prototypes))]

    def compute(data: np.ndarray, offsets: np.ndarray) -> list:
        codes, text = grams(data, offsets)
        n = len(offsets) - 1
        known = np.bincount(text, minlength=n) > 0
        vectors = profiles(text, codes, n)
        scores = vectors @ table.T / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
        best = np.where(known & (len(prototypes) > 0), scores.argmax(axis=1), len(names) - 1)
        score = np.where(best < len(names) - 1, np.clip(scores.max(axis=1), 0, 1), 0).astype(np.float64)
        return [pa.array(names[best], pa.string()), score]

    return with_text_columns(docs, compute, [StructField("lang_pred", StringType()), StructField("score", DoubleType())],
                             keep, PIECE_BYTES)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of learning: a fixed quarter by the checksum of its id; a null id always is."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(True))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` in a language that can be told, with all their columns.

    Rows without letters and rows below ``LEAST_SCORE`` go.  Without any
    labelled language nothing can be told and all rows stay.
    """
    prototypes = fit(docs.where(~is_held_out(F.col("doc_id"))))
    if not prototypes:
        return docs
    own, restored = under_private_names(docs, "text")
    found = identify(own, prototypes, own.columns[:-1])
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select(*restored)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language and its score for every document, learned from the three quarters not held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang")
    prototypes = fit(docs.where(~is_held_out(F.col("doc_id"))))
    return identify(docs, prototypes).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
