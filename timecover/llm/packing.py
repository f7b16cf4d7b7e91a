"""Packing documents into training sequences next to related ones.

Documents are sorted by topic, so that those with the same rare terms stand near
each other, and dealt out in shards in that order.  A shard has an inverted index
with BM25 weights over token ids; the document that opens a sequence is the
query, and the best matches not yet placed follow it until the sequence is full.  What is
left of the last match opens the next sequence, so no padding arises within a
shard, and a shard's rest is cut into sequences whose length is a power of two.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, count, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer

from timecover.llm.byte_pairs import Ragged
from timecover.llm.flat import pieces, texts
from timecover.llm.work import written
from timecover.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 1
# Tokens of one shard's index.
SHARD_TOKENS = 4_000_000
# Terms of the opening document that make up its query: those with the highest weights.
QUERY_TERMS = 24
NEIGHBOURS = 16
# Documents that the order of topics is fitted on, those in its smallest groups, and the size of their vectors.
SAMPLE_DOCS, LEAF_DOCS = 5000, 8
DIMENSIONS = 16
BATCH_BYTES = 1_000_000
# Different parts of texts whose token ids a worker process remembers.
KNOWN_PARTS = 500_000
# Different parts that the tokenizer gets as one text, and the sign between them.
ENCODED_TOGETHER = 100
MARK = "\0"
SATURATION, LENGTH_SHARE = 1.2, 0.75

LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
IS_LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz"))
# Visible ASCII characters other than letters and the apostrophe.
IS_SIGN = (np.arange(256) > 32) & (np.arange(256) < 127) & ~IS_LETTER & (np.arange(256) != ord("'"))


def encode_parts(encoder: Tokenizer, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all ``parts`` (without spaces) in a row, and the number of ids of each.

    Some parts at a time are encoded as one text with a mark between them, which
    is about twice as fast as one by one; parts that hold the mark are not.
    """
    mark = encoder.encode(MARK, add_special_tokens=False).ids
    if len(mark) > 1 or any(MARK in part for part in parts):
        found = [e.ids for e in encoder.encode_batch_fast(parts, add_special_tokens=False)]
        return np.array(list(chain.from_iterable(found)), np.int64), np.array(list(map(len, found)), np.int64)
    joined = [f" {MARK} ".join([*parts[k:k + ENCODED_TOGETHER], ""]) for k in range(0, len(parts), ENCODED_TOGETHER)]
    found = encoder.encode_batch_fast(joined, add_special_tokens=False)
    ids = np.fromiter(chain.from_iterable(e.ids for e in found), np.int64)
    ends = np.flatnonzero(ids == mark[0])
    return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1


def word_parts(data: np.ndarray, offsets: np.ndarray) -> list[list[bytes]]:
    """The texts' parts in lower case, cut at white space and between ASCII letters and ASCII signs.

    No cut is made at an apostrophe, which may belong to the letters behind it,
    nor beside other characters, which may be letters, marks or signs.
    """
    data = LOWER_CASE[data]
    letter, sign = IS_LETTER[data], IS_SIGN[data]
    cuts = np.flatnonzero(letter[:-1] & sign[1:] | sign[:-1] & letter[1:]) + 1
    spaced = np.insert(data, cuts, ord(" ")).tobytes()
    ends = (offsets + np.searchsorted(cuts, offsets)).tolist()
    return [spaced[a:b].split() for a, b in pairwise(ends)]


class PartIds:
    """Token ids of parts, each encoded when it first comes up.

    Holds about ``KNOWN_PARTS`` parts.  Beyond that it forgets all but the half
    that came up most often, which bounds its memory and changes no result.
    """

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.encoder = Tokenizer.from_str(tokenizer)
        self.encoder.encode_special_tokens = True
        self.numbers: dict = defaultdict(count().__next__)
        self.ids, self.counts, self.uses = (np.zeros(0, np.int64) for _ in range(3))
        self.part_vectors = np.zeros((0, DIMENSIONS), np.float32)

    def forget(self, kept: int) -> None:
        """Forget all but the ``kept`` parts that came up most often; these stay in their order."""
        own = np.sort(np.argsort(-self.uses, kind="stable")[:kept])
        known = np.zeros(len(self.uses), bool)
        known[own] = True
        self.numbers = defaultdict(count(len(own)).__next__, zip(compress(self.numbers, known.tolist()), range(len(own))))
        self.ids = Ragged(self.ids, self.counts).take(own)
        self.part_vectors = self.part_vectors[own[own < len(self.part_vectors)]]
        self.counts, self.uses = self.counts[own], self.uses[own]

    def of(self, rows: list[list[bytes]]) -> list[np.ndarray]:
        """The ids of each row's parts in a row."""
        if len(self.numbers) > KNOWN_PARTS:
            self.forget(KNOWN_PARTS // 2)
        order = [np.fromiter(map(self.numbers.__getitem__, row), np.int64, len(row)) for row in rows]
        new = [part.decode() for part in islice(self.numbers, len(self.counts), None)]
        self.ids, self.counts = map(np.append, (self.ids, self.counts), encode_parts(self.encoder, new))
        self.uses = np.append(self.uses, np.zeros(len(new), np.int64))
        if order:
            self.uses += np.bincount(np.concatenate(order), minlength=len(self.uses))
        ids = Ragged(self.ids, self.counts)
        self.order = order
        return [ids.take(own) for own in order]

    def vectors(self, terms: np.ndarray) -> np.ndarray:
        """Sums of ``terms`` (one vector per token id) over the parts of each row that came last, as unit vectors."""
        known = len(self.part_vectors)
        new = terms[self.ids[self.counts[:known].sum():]]
        starts = np.cumsum(self.counts[known:]) - self.counts[known:]
        sums = np.add.reduceat(np.append(new, np.zeros((1, DIMENSIONS), np.float32), axis=0), starts) if len(starts) else new
        self.part_vectors = np.concatenate([self.part_vectors, sums * (self.counts[known:] > 0)[:, None]])
        return unit(np.array([self.part_vectors[own].sum(axis=0) for own in self.order]).reshape(-1, DIMENSIONS))


@lru_cache(maxsize=1)
def part_ids(tokenizer: str) -> PartIds:
    """One table of part ids for all tasks that a worker process runs."""
    return PartIds(tokenizer)


def tokenized(docs: DataFrame, tokenizer: str, topics: Topics | None = None, end_id: int = END_ID) -> DataFrame:
    """``doc_id`` and ``ids`` (32-bit little-endian token ids with ``end_id`` behind) of every row.

    With ``topics`` also ``place``, by which related rows sort near each other.

    ``tokenizer`` is the JSON text of a tokenizer that ignores case and white
    space and never joins letters with other signs; each different part of a
    text is then tokenized once.  Names of special tokens in a text are
    ordinary text.  A null text counts as empty and has the end id alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = part_ids(tokenizer)
        for batch in batches:
            data, offsets = texts(batch.column(1))
            for a, b in pieces(offsets, BATCH_BYTES):
                found = known.of(word_parts(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]))
                rows = [np.append(ids, end_id).astype("<u4").tobytes() for ids in found]
                columns = [batch.column(0).slice(a, b - a), pa.array(rows, pa.binary())]
                if topics:
                    columns.append(pa.array(topics.places(known.vectors(topics.terms))))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = StructType([docs.schema["doc_id"], StructField("ids", BinaryType()), *([StructField("place", LongType())] if topics else [])])
    names = schema.names
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def rarity(tokens: DataFrame) -> tuple[np.ndarray, int, int]:
    """BM25's inverse document frequency per token id, the number of documents and that of their tokens.

    All documents are counted; the vocabulary bounds what is gathered.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_ids.cache_clear()  # The texts are tokenized; what comes next needs the memory.
        seen, here = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, bool)
        n = total = 0
        for batch in batches:
            for row in batch.column(0):
                ids = np.frombuffer(row.as_buffer(), "<u4")
                while ids.max() >= len(seen):
                    seen, here = np.append(seen, np.zeros_like(seen)), np.append(here, np.zeros_like(here))
                here[ids] = True
                own = np.flatnonzero(here)
                seen[own] += 1
                here[own] = False
                total += len(ids)
            n += len(batch)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, [-1, -2])), pa.array(np.append(seen[used], [n, total]))], ["id", "n"])

    counts = tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    n, total = (int(counts["n"][counts["id"] == k].sum()) for k in (-1, -2))
    counts = counts[counts["id"] >= 0]
    if counts.empty:
        return np.zeros(1), n, total
    docs_with = np.zeros(int(counts["id"].max()) + 1)
    docs_with[counts["id"]] = counts["n"]
    return np.log1p((n - docs_with + 0.5) / (docs_with + 0.5)), n, total


class Shard:
    """An inverted index over some documents' token ids."""

    def __init__(self, rows: list[np.ndarray], idf: np.ndarray, mean_size: float) -> None:
        self.sizes = np.array([len(r) for r in rows])
        size = len(idf)
        key, times = np.unique(np.concatenate(rows) + np.repeat(np.arange(len(rows)), self.sizes) * size,
                               return_counts=True)
        doc, term = key // size, key % size
        norm = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * self.sizes / mean_size)
        weight = idf[term] * times * (SATURATION + 1) / (times + norm[doc])
        self.terms = Ragged(term, np.bincount(doc, minlength=len(rows)))
        self.weights = weight
        order = np.argsort(term, kind="stable")
        self.postings, self.values = Ragged(doc[order], np.bincount(term, minlength=size)), weight[order]
        self.free = np.ones(len(rows), bool)

    def neighbours(self, doc: int) -> list[int]:
        """Free documents that match ``doc`` best, the best one last."""
        a, n = self.terms.starts[doc], self.terms.counts[doc]
        query = self.terms.values[a:a + n]
        if n > QUERY_TERMS:
            query = query[np.argpartition(-self.weights[a:a + n], QUERY_TERMS)[:QUERY_TERMS]]
        spans = [slice(x, x + y) for x, y in zip(self.postings.starts[query].tolist(), self.postings.counts[query].tolist())]
        scores = np.bincount(np.concatenate([self.postings.values[s] for s in spans]),
                             np.concatenate([self.values[s] for s in spans]), len(self.free)) * self.free
        top = np.argpartition(-scores, NEIGHBOURS)[:NEIGHBOURS] if len(scores) > NEIGHBOURS else np.arange(len(scores))
        top = top[scores[top] > 0]
        return top[np.argsort(scores[top], kind="stable")].tolist()


def fill(shard: Shard, size: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that place every token of the shard once."""
    out, sequence, used, found, opener = [], 0, 0, [], None
    for first in range(len(shard.free)):
        following = first if shard.free[first] else None
        while following is not None:
            doc, start, left = following, 0, int(shard.sizes[following])
            shard.free[doc] = False
            while left:
                if not used:
                    opener, found = doc, None
                take = min(left, size - used)
                out.append((doc, start, take, sequence, used))
                start, left, used = start + take, left - take, used + take
                if used == size:
                    sequence, used = sequence + 1, 0
            following = None
            while used and following is None and found != []:
                asked = not found
                found = found or shard.neighbours(opener)
                while found and following is None:
                    best = found.pop()
                    following = best if shard.free[best] else None
                if not found and (following is not None or not asked):
                    found = None  # these are placed, others may match too
    rest = []
    while out and out[-1][3] == sequence:
        rest.append(out.pop())
    parts = [1 << k for k in reversed(range(size.bit_length())) if used >> k & 1]
    at = 0
    for doc, start, length, _, _ in reversed(rest):
        while length:
            take = min(length, parts[0] - at)
            out.append((doc, start, take, sequence, at))
            start, length, at = start + take, length - take, at + take
            if at == parts[0]:
                parts.pop(0)
                sequence, at = sequence + 1, 0
    return out


class Topics:
    """Sorts documents so that related ones come near each other: a tree of cuts through their term vectors.

    A token's vector is random, a document's is the sum over its tokens by squared
    rarity, so documents with common rare terms point the same way.  Each cut of the
    tree lies half-way between the two clusters that it finds among the sampled
    documents; below the leaves, the signs of the vector go on sorting.
    """

    def __init__(self, idf: np.ndarray, vocabulary: int) -> None:
        idf = np.append(idf, np.full(max(0, vocabulary - len(idf)), idf.max()))  # ids that no sampled document has
        self.terms = (np.random.default_rng(2048).normal(size=(len(idf), DIMENSIONS)) * idf[:, None] ** 2).astype(np.float32)
        self.cuts = np.zeros((0, DIMENSIONS + 1), np.float32)

    def fit(self, vectors: np.ndarray) -> None:
        """Cuts of ``vectors`` down to groups of ``LEAF_DOCS``, numbered like a heap."""
        depth = max(0, int(np.log2(max(len(vectors), 1) / LEAF_DOCS)))
        self.cuts, at = np.zeros(((1 << depth) - 1, DIMENSIONS + 1), np.float32), np.zeros(len(vectors), np.int64)
        for node in range(len(self.cuts)):
            own = vectors[at == node]
            if len(own) > 1:
                ends = own[[0, np.argmin(own @ own[0])]]
                for _ in range(8):
                    near = (own @ (ends[1] - ends[0])) > (ends[1] @ ends[1] - ends[0] @ ends[0]) / 2
                    if near.all() or not near.any():
                        break
                    ends = np.stack([own[~near].mean(axis=0), own[near].mean(axis=0)])
                self.cuts[node] = np.append(ends[1] - ends[0], (ends[1] @ ends[1] - ends[0] @ ends[0]) / 2)
            own = np.flatnonzero(at == node)
            at[own] = self._below(vectors[own], at[own])

    def _below(self, vectors: np.ndarray, at: np.ndarray) -> np.ndarray:
        cuts = self.cuts[at]
        return 2 * at + 1 + (np.einsum("ij,ij->i", vectors, cuts[:, :-1]) > cuts[:, -1])

    def places(self, vectors: np.ndarray) -> np.ndarray:
        at = np.zeros(len(vectors), np.int64)
        for _ in range(len(self.cuts).bit_length()):
            at = self._below(vectors, at)
        return at << DIMENSIONS | (vectors > 0) @ (1 << np.arange(DIMENSIONS))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; an empty document's stays zero."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def topics_of(docs: DataFrame, tokenizer: str) -> Topics:
    """Fitted on about ``SAMPLE_DOCS`` documents, chosen by their ids' hashes; every document is then sorted by it."""
    share = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, docs.count() // SAMPLE_DOCS)))
    sample = written(tokenized(docs.where(share == 0).limit(2 * SAMPLE_DOCS), tokenizer), "sampled-documents")
    topics = Topics(rarity(sample)[0], Tokenizer.from_str(tokenizer).get_vocab_size())
    terms = topics.terms

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms[np.frombuffer(r.as_buffer(), "<u4")[:-1]].sum(axis=0).tobytes() for r in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["vector"])

    found = sample.select("ids").mapInArrow(vectors, "vector binary").collect()
    topics.fit(unit(np.array([np.frombuffer(r.vector, np.float32) for r in found]).reshape(-1, DIMENSIONS)))
    return topics


def packed(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS,
           shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pieces of all rows of ``docs`` in sequences of at most ``size`` tokens (a power of two).

    Columns ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (32-bit little-endian token ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Every token, each
    document's end id included, lies in one piece.  An empty table gives no
    pieces; repeated rows are packed each by itself.
    """
    tokens = written(tokenized(docs, tokenizer, topics_of(docs, tokenizer)), "token-ids")
    idf, n, total = rarity(tokens)
    mean_size = total / max(n, 1)

    def pieces_of(ids: list, rows: list[np.ndarray], number: int) -> tuple[pa.RecordBatch, int]:
        shard = Shard(rows, idf, mean_size)
        doc, start, length, sequence, offset = np.array(fill(shard, size)).T
        cut = [rows[d][s:s + n].astype("<u4").tobytes() for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist())]
        return pa.RecordBatch.from_arrays(
            [pa.chunked_array(ids).combine_chunks().take(pa.array(doc)), pa.array(start), pa.array(length),
             pa.array(cut, pa.binary()), pa.array(shard.sizes[doc]), pa.array(sequence + number), pa.array(offset)],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]), number + int(sequence[-1]) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_ids.cache_clear()  # The texts are tokenized; a shard's index needs the memory.
        number = TaskContext.get().partitionId() << 40
        ids, rows, held = [], [], 0
        for batch in batches:
            first = 0
            for k, row in enumerate(batch.column(1)):
                rows.append(np.frombuffer(row.as_buffer(), "<u4").astype(np.int64))
                held += len(rows[-1])
                if held >= shard_tokens:
                    out, number = pieces_of([*ids, batch.column(0).slice(first, k + 1 - first)], rows, number)
                    yield out
                    ids, rows, held, first = [], [], 0, k + 1
            ids.append(batch.column(0).slice(first))
        if rows:
            yield pieces_of(ids, rows, number)[0]

    # Rows on one place, such as copies, may fill many shards; their ids spread them.
    order = ["place", "doc_id", F.crc32("ids")]
    ordered = tokens.repartitionByRange(max(1, -(-total // shard_tokens)), *order).sortWithinPartitions(*order)
    return ordered.select("doc_id", "ids").mapInArrow(run, StructType([docs.schema["doc_id"], *(StructField(c, LongType()) for c in (
        "start", "length")), StructField("ids", BinaryType()), *(StructField(c, LongType()) for c in (
            "doc_tokens", "sequence_id", "offset"))]))


def read_tokenizer(tokenizer_dir: str | None = None) -> str:
    """The tokenizer's JSON text from ``tokenizer_dir``, by default the environment variable ``TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(encoding="utf-8")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each part of every document lies in the packed sequences, with a CRC-32 of its token ids."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return packed(docs, read_tokenizer(tokenizer_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
