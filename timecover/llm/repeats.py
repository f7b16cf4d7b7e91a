"""Passages that occur more than once in a corpus, exact to the byte.

A byte is repeated if it lies in a string of ``length`` bytes that also starts
earlier: in a text with a smaller ``doc_id``, or before in the same text.

The suffixes of all texts are compared by a sample of them.  The sample is
chosen by content: of the ``GRAM``-byte strings in a window of ``length``
bytes, the one with the smallest hash is the window's anchor, so equal windows
have equal anchors at equal places.  Neighbouring windows with the same anchor
form a run.  Runs are sorted by the name (hash) of their anchor, then of their
bytes:

1. A run whose anchor occurs nowhere else repeats nothing.
2. Of runs with equal bytes, all but the earliest are repeated as a whole.
3. Runs with the same anchor but different bytes may still share some windows.
   Their bytes are fetched, and their windows are compared one by one.  An
   anchor with very many runs is compared in parts; what is the earliest in
   its part is then compared by the windows' names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timecover.llm.flat import mix, pieces, prefix_hashes, span_hashes, texts
from timecover.llm.work import written
from timecover.sources.tables import table_path

LENGTH = 100
GRAM = 32
# Runs of one anchor that one step compares; those of an anchor with more are dealt out in parts.
PART_RUNS = 10_000


def _row_key() -> list[Column]:
    """``doc``, the id (a null one counts as the largest), and ``tag``, 16 bits of the text's hash.

    Rows that share an id but not a text stay apart by the tag.
    """
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
            F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(F.lit(0xFFFF)).alias("tag")]


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each window of ``width`` values."""
    have = 1
    while 2 * have <= width:
        values, have = np.minimum(values[:-have], values[have:]), 2 * have
    return np.minimum(values[:len(values) - (width - have)], values[width - have:]) if have < width else values


def runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: anchor and block names, text, first window and number of windows."""
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums = prefix_hashes(data)
    gram = min(GRAM, length)
    at = np.arange(len(data) - gram + 1)
    grams = span_hashes(sums, at, at + gram)
    anchor = _lowest(grams, length - gram + 1)
    whole = np.zeros(len(data) + 1, np.int64)
    ends = offsets[1:]
    long = np.diff(offsets) >= length
    np.add.at(whole, offsets[:-1][long], 1)
    np.add.at(whole, ends[long] - length + 1, -1)
    inside = np.cumsum(whole)[:len(anchor)] > 0
    edge = np.zeros(len(anchor) + 1, bool)
    edge[offsets[offsets <= len(anchor)]] = True
    # A window that begins with its anchor ends a run, even if the same string follows: no run repeats itself.
    passed = grams[:len(anchor)] == anchor
    cut = np.flatnonzero((anchor[1:] != anchor[:-1]) | passed[:-1] | (inside[1:] != inside[:-1]) | edge[1:-1]) + 1
    first, last = np.append(0, cut), np.append(cut, len(anchor))
    first, last = first[inside[first]], last[inside[first]]
    text = np.searchsorted(offsets, first, "right") - 1
    block = span_hashes(sums, first, last - 1 + length)
    return anchor[first].view(np.int64), block.view(np.int64), text, first - offsets[text], last - first


def _later(doc: np.ndarray, place: np.ndarray, leader: np.ndarray) -> np.ndarray:
    """Whether each row starts later than the row at ``leader``."""
    start = place >> 16
    return (doc > doc[leader]) | ((doc == doc[leader]) & (start > start[leader]))


def _leaders(keys: list[np.ndarray], doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For each row the earliest row with the same keys."""
    order, leader = np.lexsort((place, doc, *reversed(keys))), np.zeros(len(doc), np.int64)
    new = np.append(True, np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0))[:len(order)]
    leader[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return leader


def _all_runs(docs: DataFrame, length: int) -> DataFrame:
    """All runs; those that repeat another of the same batch are settled here (``n`` < 0) and dealt out evenly."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, tags = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            data, offsets = texts(batch.column(2))
            found = [(np.zeros(0, np.int64),) * 5]
            for a, b in pieces(offsets):
                anchor, block, text, start, n = runs(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], length)
                found.append((anchor, block, docs[a:b][text], start << 16 | tags[a:b][text], n))
            anchor, block, doc, place, n = map(np.concatenate, zip(*found))
            known = _later(doc, place, _leaders([anchor, block], doc, place))
            joined = known & np.append(False, known[:-1] & (doc[1:] == doc[:-1]) & (place[1:] - place[:-1] == n[:-1] << 16))
            head = np.flatnonzero(~joined)
            n = np.add.reduceat(n, head) if len(n) else n
            known, anchor, block, doc, place = (x[head] for x in (known, anchor, block, doc, place))
            anchor = np.where(known, mix((doc ^ place).view(np.uint64)).view(np.int64), anchor)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (anchor, block, doc, place, np.where(known, -n, n)))),
                                             ["anchor", "block", "doc", "place", "n"])

    return docs.select(*_row_key(), "text").mapInArrow(run, "anchor long, block long, doc long, place long, n long")


def _settled(found: DataFrame) -> DataFrame:
    """Repeated runs (``anchor`` null), and those whose windows must be compared with others of their ``anchor``."""
    named = Window.partitionBy("anchor", "block").orderBy("doc", "place")
    anchored = Window.partitionBy("anchor")
    start = F.shiftright("place", 16)
    rows = found.select("*", F.first(F.struct(F.col("doc"), start.alias("start"))).over(named).alias("first"),
                        F.row_number().over(named).alias("copy")).select(
        "*", (F.min("block").over(anchored) != F.max("block").over(anchored)).alias("shared"))
    repeated = (F.col("n") < 0) | (F.struct(F.col("doc"), start.alias("start")) > F.col("first"))
    return rows.where(repeated | (F.col("shared") & (F.col("copy") == 1))).select(
        F.when(~repeated, F.col("anchor")).alias("anchor"), "doc", "place", F.abs("n").alias("n"))


def _in_parts(unsure: DataFrame, part_runs: int) -> DataFrame:
    """``unsure`` with a ``part`` of about ``part_runs`` runs for each run; -1 if its anchor has no more than that."""
    large = unsure.groupBy("anchor").agg(F.count("*").alias("runs")).where(F.col("runs") > part_runs)
    part = F.pmod(F.xxhash64("doc", "place"), F.ceil(F.col("runs") / part_runs))
    return unsure.join(F.broadcast(large), "anchor", "left").select(
        *unsure.columns, F.coalesce(part, F.lit(-1)).cast("long").alias("part"))


def _spans(table: DataFrame) -> DataFrame:
    """All places of each row of ``table`` (``place``, ``n`` and perhaps ``anchor`` and ``part``) in one list per text."""
    fields = [c for c in table.columns if c not in ("doc", "place")]
    return table.groupBy("doc", F.col("place").bitwiseAND(F.lit(0xFFFF)).alias("tag")).agg(
        F.collect_list(F.struct(F.shiftright("place", 16).alias("start"), *fields)).alias("spans"))


def _with_spans(docs: DataFrame, table: DataFrame, how: str) -> DataFrame:
    """``docs`` (with ``doc`` and ``tag``) and each row's ``spans``."""
    return docs.join(_spans(table).hint("shuffle_hash"), ["doc", "tag"], how)


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, the row key and the compressed text, which is what must travel to its spans."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor().compress
        for batch in batches:
            packed = [press(text.as_buffer()) for text in batch.column(3).fill_null("").cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(packed, pa.binary())],
                                             ["doc_id", "doc", "tag", "packed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", *_row_key(), "text").mapInArrow(run, f"doc_id {kind}, doc long, tag long, packed binary")


def _snippets(docs: DataFrame, unsure: DataFrame, length: int) -> DataFrame:
    """The bytes of each run in ``unsure``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for doc, tag, packed, spans in zip(*(c.to_pylist() for c in batch.columns)):
                text = unpack(packed)
                yield pa.RecordBatch.from_arrays([
                    pa.array([s["anchor"] for s in spans]), pa.array([s["part"] for s in spans]),
                    pa.array([doc] * len(spans)),
                    pa.array([s["start"] << 16 | tag for s in spans]),
                    pa.array([text[s["start"]:s["start"] + s["n"] - 1 + length] for s in spans], pa.binary())],
                    ["anchor", "part", "doc", "place", "bytes"])

    return _with_spans(_packed(docs), unsure, "inner").select("doc", "tag", "packed", "spans").mapInArrow(
        run, "anchor long, part long, doc long, place long, bytes binary")


def _compared(snippets: DataFrame, length: int) -> DataFrame:
    """Windows that occur earlier in another snippet of the same anchor and part, as places and numbers of windows.

    If the anchor has several parts, each other window follows with its ``name``.
    """
    def windows(anchor: np.ndarray, part: np.ndarray, doc: np.ndarray, place: np.ndarray,
                column: pa.Array) -> pa.RecordBatch:
        data, offsets = texts(column)
        n = np.diff(offsets) - length + 1
        snippet = np.repeat(np.arange(len(n)), n)
        shift = np.arange(len(snippet)) - np.repeat(np.cumsum(n) - n, n)
        at = offsets[snippet] + shift
        name = span_hashes(prefix_hashes(data), at, at + length)
        where, doc = place[snippet] + (shift << 16), doc[snippet]
        later = _later(doc, where, _leaders([anchor[snippet], part[snippet], name], doc, where))
        opens = later & ~np.append(False, later[:-1] & (snippet[1:] == snippet[:-1]))
        first = np.flatnonzero(opens)
        count = np.diff(np.append(np.cumsum(later)[first] - 1, later.sum()))
        left = np.flatnonzero(~later & (part[snippet] >= 0))
        rows = np.append(first, left)
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[rows]), pa.array(where[rows]), pa.array(np.append(count, np.ones(len(left), np.int64))),
             pa.array(name[rows].view(np.int64), mask=np.arange(len(rows)) < len(first))], ["doc", "place", "n", "name"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            rest.append(batch)
            anchor, part = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            others = np.flatnonzero((anchor != anchor[-1]) | (part != part[-1]))
            before = rest[-2] if len(rest) > 1 else batch
            border = int(others[-1]) + 1 if len(others) else 0
            if border or (before.column(0)[-1], before.column(1)[-1]) != (batch.column(0)[-1], batch.column(1)[-1]):
                # All snippets of the groups before the last one are here.
                rest[-1] = batch.slice(0, border)
                yield windows(*_columns(rest))
                rest = [batch.slice(border)]
        if rest:
            yield windows(*_columns(rest))

    group = ["anchor", "part"]
    return snippets.repartition(*group).sortWithinPartitions(*group).mapInArrow(
        run, "doc long, place long, n long, name long")


def _across_parts(left: DataFrame) -> DataFrame:
    """The windows in ``left`` that start later than one of the same ``name``; each part has few of one name."""
    start = F.struct(F.col("doc"), F.shiftright("place", 16).alias("start"))
    return left.select("doc", "place", "n", start.alias("own"), F.min(start).over(Window.partitionBy("name")).alias("first")
                       ).where("own > first").select("doc", "place", "n")


def _columns(batches: list[pa.RecordBatch]) -> list:
    table = pa.Table.from_batches(batches)
    return [*(np.asarray(table.column(k)) for k in range(4)), table.column(4).combine_chunks().cast(pa.large_binary())]


def repeated_windows(docs: DataFrame, length: int = LENGTH, part_runs: int = PART_RUNS) -> DataFrame:
    """Every window of ``length`` bytes that also starts earlier, as ``doc``, ``place`` and ``n`` windows in a row.

    ``doc`` is the document's id; ``place`` holds the first window's start in
    its upper 48 bits and the row's tag in the lower 16.  Rows that share an id
    count as one document: equal places in them don't repeat each other.
    """
    settled = written(_settled(_all_runs(docs, length)), "runs")
    sure = settled.where("anchor is null").drop("anchor")
    unsure = _in_parts(settled.where("anchor is not null"), part_runs)
    found = written(_compared(_snippets(docs, unsure, length), length), "windows")
    return sure.unionByName(found.where("name is null").drop("name")).unionByName(
        _across_parts(found.where("name is not null")))


def covered(size: int, spans: list[dict] | None, length: int) -> np.ndarray:
    """Start and end of each maximal run of repeated bytes in a text of ``size`` bytes."""
    if not spans:
        return np.zeros((0, 2), np.int64)
    depth = np.zeros(size + 1, np.int64)
    start = np.array([s["start"] for s in spans])
    np.add.at(depth, start, 1)
    np.add.at(depth, start + np.array([s["n"] for s in spans]) - 1 + length, -1)
    inside = np.concatenate([[False], np.cumsum(depth[:-1]) > 0, [False]])
    return np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)


def without(text: bytes, cut: np.ndarray) -> bytes:
    ends = [0, *cut[:, 1].tolist()]
    return b"".join(text[a:b] for a, b in zip(ends, [*cut[:, 0].tolist(), len(text)]))


def repeat_digests(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What removing all repeated bytes does to every row of ``docs``.

    Columns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept_sha256`` (of the bytes left, in lowercase hexadecimal
    digits).  A null text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = []
            for packed, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                text = unpack(packed)
                cut = covered(len(text), spans, length)
                out.append((len(text), int((cut[:, 1] - cut[:, 0]).sum()), len(cut),
                            hashlib.sha256(without(text, cut)).hexdigest()))
            if out:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*out))],
                                                 ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = _with_spans(_packed(docs), repeated_windows(docs, length), "left")
    return found.select("doc_id", "packed", "spans").mapInArrow(
        run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """All rows and columns of ``docs``, with every repeated passage cut out of ``text``.

    Characters that are only partly repeated stay.  A null text stays null.
    """
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = []
            for text, spans in zip(batch.column(at).to_pylist(), batch.column(len(docs_columns)).to_pylist()):
                if spans:
                    data = text.encode()
                    cut = covered(len(data), spans, length)
                    inner = np.append((np.frombuffer(data, np.uint8) & 0xC0) == 0x80, False)
                    for k in range(3):  # move both borders inwards to whole characters
                        cut[:, 0] += inner[cut[:, 0]]
                        cut[:, 1] -= inner[cut[:, 1]]
                    text = without(data, cut).decode()
                left.append(text)
            columns = batch.columns[:len(docs_columns)]
            columns[at] = pa.array(left, pa.string())
            yield pa.RecordBatch.from_arrays(columns, docs_columns)

    docs_columns = docs.columns
    keyed = docs.select(*(F.col(c).alias(f"own_{k}") for k, c in enumerate(docs_columns)), *_row_key())
    found = _with_spans(keyed, repeated_windows(docs, length), "left")
    return found.select(*(f"own_{k}" for k in range(len(docs_columns))), "spans").mapInArrow(run, docs.schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document after removing each byte in a 100-byte string that also starts earlier."""
    return repeat_digests(spark.read.parquet(table_path(data_dir, "documents")))
