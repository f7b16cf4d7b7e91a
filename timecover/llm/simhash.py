"""Near copies of whole texts by SimHash fingerprints.

Every text gets a 64-bit fingerprint of its word shingles; fingerprints that
differ in few bits are linked, and linked texts form groups.  Two fingerprints
at most ``max_bits`` apart agree in at least ``BLOCKS - max_bits`` of
``BLOCKS`` blocks of bits, so only fingerprints that share such a choice of
blocks are compared.  Equal fingerprints are merged before, so a group of
thousands of exact copies is compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from timecover.llm.columns import under_private_names
from timecover.llm.components import components
from timecover.llm.flat import pieces, texts, words
from timecover.llm.work import written
from timecover.sources.tables import table_path

SHINGLE_WORDS = 4
MAX_BITS = 4
# More blocks than differing bits: any max_bits flips leave at least three blocks alike.
SPARE_BLOCKS = 3
# Fingerprints compared in one group; a larger group is dealt out as pairs of parts of this size.
GROUP_PART = 8192

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Space-joined shingles of ``size`` words of each text, as spans of one buffer.

    Returns the buffer, start and end of every shingle, and for each text the
    number of shingles before it (one more entry than texts).  A text with
    fewer words has one shingle, the whole sequence; one without words, none.
    """
    starts, ends, before = words(data, offsets)
    if not len(starts):
        return b"", starts, ends, before
    n_words = np.diff(before)
    text = np.repeat(np.arange(len(n_words)), n_words)
    joined = _LOWER[data]
    inner = np.ones(len(starts), bool)
    inner[before[1:][n_words > 0] - 1] = False
    keep = np.zeros(len(data) + 1, np.int8)
    np.add.at(keep, starts, 1)
    np.add.at(keep, ends + inner, -1)
    joined[ends[inner]] = 32
    kept = np.cumsum(keep[:-1]).astype(bool)
    where = np.cumsum(kept) - 1
    s, e = where[starts], where[ends - 1] + 1
    last = np.minimum(np.arange(len(starts)) + size - 1, before[text + 1] - 1)
    whole = (np.arange(len(starts)) + size <= before[text + 1]) | (np.arange(len(starts)) == before[text])
    return joined[kept].tobytes(), s[whole], e[last][whole], np.searchsorted(np.flatnonzero(whole), before)


def simhash(data: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """64-bit fingerprint of each text: a bit is 1 if it is set in over half of the shingles' hashes; no words, zero."""
    joined, s, e, before = shingles(data, offsets, size)
    out, n = np.zeros(len(offsets) - 1, np.uint64), np.diff(before)
    if not len(s):
        return out
    digest = xxhash.xxh64_intdigest
    h = np.fromiter((digest(joined[a:b], 42) for a, b in zip(s.tolist(), e.tolist())), np.uint64, len(s))
    full = np.flatnonzero(n)
    bits = np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_in = np.add.reduceat(bits, before[:-1][full], axis=0, dtype=np.int64)
    out[full] = np.packbits(2 * set_in > n[full][:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and 64-bit ``fingerprint`` of every row; a null text counts as empty (fingerprint 0)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = texts(batch.column(1))
            found = [simhash(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], shingle_words)
                     for a, b in pieces(offsets)]
            prints = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["doc_id", "fingerprint"])

    schema = StructType([docs.schema["doc_id"], StructField("fingerprint", LongType())])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def forest(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links within ``max_bits`` that connect all values which such links can connect: at most one per value."""
    edges, left, waiting = [], values, []
    while len(left) or waiting:
        if not waiting:
            waiting, left = [left[0]], left[1:]
        here = waiting.pop()
        near = np.bitwise_count(left ^ here) <= max_bits
        if near.any():
            edges += [(int(here), int(x)) for x in left[near]]
            waiting += list(left[near])
            left = left[~near]
    return edges


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints, enough to join every group that close pairs form.

    ``prints`` has distinct ``fingerprint`` values.  Groups that share blocks
    are compared whole; above ``GROUP_PART`` values they are split into parts
    and each pair of parts is a group of its own, so no task holds all of a
    large one.
    """
    blocks = max_bits + SPARE_BLOCKS
    edges = [64 * k // blocks for k in range(blocks + 1)]
    block = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = np.array([sum(c) for c in combinations(block, SPARE_BLOCKS)], np.uint64).view(np.int64).tolist()
    keyed = prints.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "shared"))
    large = keyed.groupBy("choice", "shared").count().where(F.col("count") > GROUP_PART)
    parts = F.ceil(F.coalesce("count", F.lit(1)) / GROUP_PART).cast("int")
    mine = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    dealt = (keyed.join(large, ["choice", "shared"], "left").select("choice", "shared", "fingerprint", mine.alias("mine"),
             F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
             .select("choice", "shared", F.least("mine", "other").alias("p"), F.greatest("mine", "other").alias("q"),
                     "fingerprint"))
    group = ["choice", "shared", "p", "q"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int64)] * 5
        for batch in _and_end(batches):
            if batch is not None:
                rest = [np.concatenate([r, np.asarray(c, np.int64)]) for r, c in zip(rest, batch.columns)]
            n = len(rest[0])
            if not n:
                continue
            new = np.flatnonzero(np.any([c[1:] != c[:-1] for c in rest[:4]], axis=0)) + 1
            bounds = np.concatenate([[0], new, [n] if batch is None else []]).astype(np.int64)
            values, sizes = rest[4].view(np.uint64), np.diff(bounds)
            found = []
            two = bounds[:-1][sizes == 2]
            close = two[np.bitwise_count(values[two] ^ values[two + 1]) <= max_bits]
            found.append(np.stack([values[close], values[close + 1]], axis=1))
            for k in np.flatnonzero(sizes > 2):
                if links := forest(values[bounds[k]:bounds[k + 1]], max_bits):
                    found.append(np.array(links, np.uint64))
            pairs = np.concatenate(found).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
            rest = [c[bounds[-1]:] for c in rest]

    return dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(run, "a long, b long")


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (64-bit integer) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    of at most ``max_bits`` differing bits.  Texts without words (or null)
    have fingerprint 0 and link like any other; repeated rows stay repeated;
    an empty table gives an empty result.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = components(near_links(distinct, max_bits))
    grouped = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    lowest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of the documents: fingerprint as 16 hexadecimal digits and the group's smallest ``doc_id``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return near_copies(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group of near copies, with all columns of ``docs``.

    The row with the smallest ``doc_id`` stays (a null id is the largest; of
    rows that share an id, the one with the smallest text hash).
    """
    key = F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("id"),
                   F.xxhash64("text").alias("text_hash"))
    groups = near_copies(docs.select(key.alias("doc_id"), "text"), shingle_words, max_bits)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("group_first")).distinct()
    own, restored = under_private_names(docs, "doc_id", "text")
    return own.withColumn("group_first", key).join(first, "group_first", "left_semi").dropDuplicates(
        ["group_first"]).select(*restored)
