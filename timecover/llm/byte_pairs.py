"""Byte-level BPE with a rank queue that serves a whole batch of texts.

All different pre-tokens of a batch lie in one linked list of parts.  A queue
holds, for every merge rank, the list positions whose pair would merge at that
rank; a three-level bitmap over the ranks finds the lowest rank in use by
find-first-set.  Taking a rank merges all its positions in every pre-token at
once.  Entries whose pair has changed meanwhile are stale and are skipped.  The
work grows with the number of merges, also inside a pre-token of a million
bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from timecover.llm.flat import pieces, texts
from timecover.sources.tables import table_path

# Words with their leading space, numbers, other signs and white space, as the rank files expect them.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Bytes of text whose different pre-tokens are encoded together.
BATCH_BYTES = 32_000_000


class Ragged:
    """Lists of numbers in one array: ``take`` joins the lists at the given places."""

    def __init__(self, values: np.ndarray, counts: np.ndarray) -> None:
        self.values, self.counts, self.starts = values, counts, np.cumsum(counts) - counts

    def take(self, places: np.ndarray) -> np.ndarray:
        n = self.counts[places]
        return self.values[np.repeat(self.starts[places] - (np.cumsum(n) - n), n) + np.arange(n.sum())]


class RankQueue:
    """Positions waiting per merge rank, with a bitmap of 64-bit words on three levels over the ranks."""

    def __init__(self) -> None:
        self.waiting: dict[int, list[np.ndarray]] = defaultdict(list)
        self.levels: list[dict[int, int]] = [defaultdict(int), defaultdict(int), defaultdict(int)]

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        bounds = [0, *cuts.tolist(), len(ranks)]
        for a, b, rank in zip(bounds, bounds[1:], ranks[bounds[:-1]].tolist()):
            self.waiting[rank].append(positions[a:b])
            for level in self.levels:
                level[rank >> 6] |= 1 << (rank & 63)
                rank >>= 6

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank in use and its positions, in order; None when nothing waits."""
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            if not word:
                return None
            rank = rank << 6 | (word & -word).bit_length() - 1
        found, at = self.waiting.pop(rank), rank
        for level in self.levels:
            level[at >> 6] &= ~(1 << (at & 63))
            if level[at >> 6]:
                break
            at >>= 6
        return rank, np.unique(np.concatenate(found)) if len(found) > 1 else found[0]


class BytePairs:
    """A byte-level BPE vocabulary: ranks are token ids, and lower ranks merge first.

    Every token of two bytes or more must arise from merges of lower rank, as
    in any trained vocabulary; ``ValueError`` otherwise.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.size = max(ranks.values()) + 1
        if self.size > 1 << 18:
            raise ValueError("more ranks than the three bitmap levels hold")
        self.tokens = [b""] * self.size
        pairs = {}
        for token, rank in ranks.items():
            self.tokens[rank] = token
            for k in range(1, len(token)):
                left, right = ranks.get(token[:k]), ranks.get(token[k:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
        self.keys = np.array(sorted(pairs), np.int64)
        self.made = np.array([pairs[k] for k in self.keys.tolist()], np.int32)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        _, counts = self.encode(list(ranks))
        if counts.max() > 1:
            raise ValueError("the vocabulary has tokens that no merges reach")

    @classmethod
    def read(cls, path: str) -> BytePairs:
        """From a file with one base64 token and its rank per line."""
        with open(path, "rb") as file:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each pair merges; -1 if it doesn't."""
        if not len(self.keys):
            return np.full(len(left), -1, np.int32)
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.made[at], np.int32(-1))

    def encode(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pre-tokens in a row, and the number of ids of each."""
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        n = int(lengths.sum())
        token = np.append(self.single[np.frombuffer(b"".join(parts), np.uint8)], np.int32(0))
        following, previous = np.arange(1, n + 2), np.arange(-1, n)
        ends = np.cumsum(lengths)
        following[ends[lengths > 0] - 1] = n       # position n stands for "none"
        previous[(ends - lengths)[lengths > 0]] = n
        rank = np.full(n + 1, -1, np.int32)
        linked = np.flatnonzero(following[:n] < n)
        rank[linked] = self._ranks(token[linked], token[following[linked]])
        alive = np.ones(n + 1, bool)
        alive[n] = False
        queue = RankQueue()
        linked = linked[rank[linked] >= 0]
        queue.push(rank[linked], linked)
        while (taken := queue.pop()) is not None:
            merged, at = taken
            at = at[rank[at] == merged]
            if len(at) > 1:
                # Pairs that overlap, as in "aaaa", merge from the left: every second one of a run.
                chained = np.append(False, following[at[:-1]] == at[1:])
                if chained.any():
                    index = np.arange(len(at))
                    at = at[(index - np.maximum.accumulate(np.where(chained, 0, index))) % 2 == 0]
            if not len(at):
                continue
            gone = following[at]
            after = following[gone]
            token[at], following[at] = merged, after
            previous[after] = at
            alive[gone], rank[gone] = False, -1
            before = previous[at]
            before = before[before < n]
            changed = np.concatenate([at, before[alive[before]]])
            after = following[changed]
            new = np.where(after < n, self._ranks(token[changed], token[after]), np.int32(-1))
            rank[changed] = new
            queue.push(new[new >= 0], changed[new >= 0])
        kept = np.append(0, np.cumsum(alive[:n]))
        return token[:n][alive[:n]], kept[ends] - kept[ends - lengths]

    def encode_texts(self, rows: list[str]) -> Iterator[list[int]]:
        """Token ids of each text; every match of ``SPLIT`` is encoded by itself, each different one once.

        The pattern runs over each different space-led chunk once.  Only where
        white space reaches over a chunk's border can a match do so too; such a
        text is split as a whole.
        """
        chunks: dict = defaultdict(count().__next__)
        order = []
        for row in rows:
            first, *rest = row.split(" ")
            order.append(np.fromiter(map(chunks.__getitem__, chain([(first,)], rest)), np.int64, len(rest) + 1))
        plain = [chunk[0] if isinstance(chunk, tuple) else chunk for chunk in chunks]
        opens = np.array([not chunk or chunk[0].isspace() for chunk in plain], bool)
        closes = np.array([not chunk or chunk[-1].isspace() for chunk in plain], bool)
        for k, own in enumerate(order):
            if np.any(closes[own[:-1]] & opens[own[1:]]):
                order[k] = np.array([chunks[(rows[k],)]])
        split, parts = regex.compile(SPLIT).findall, defaultdict(count().__next__)
        found = [split(chunk[0] if isinstance(chunk, tuple) else " " + chunk) for chunk in chunks]
        part_of = np.fromiter(map(parts.__getitem__, chain.from_iterable(found)), np.int64)
        per_chunk = Ragged(part_of, np.fromiter(map(len, found), np.int64, len(found)))
        per_part = Ragged(*self.encode([part.encode() for part in parts]))
        ids = Ragged(per_part.take(per_chunk.values), np.add.reduceat(
            np.append(per_part.counts[per_chunk.values], 0), per_chunk.starts) * (per_chunk.counts > 0))
        for own in order:
            yield ids.take(own).tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encoded(docs: DataFrame, vocabulary: BytePairs) -> DataFrame:
    """``doc_id`` and ``token_ids`` (array of int) of every row; a null or empty text has no tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _rows(batches):
            ids = list(vocabulary.encode_texts(rows))
            yield pa.RecordBatch.from_arrays([batch, pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "token_ids"])

    return docs.select("doc_id", "text").mapInArrow(
        run, StructType([docs.schema["doc_id"], StructField("token_ids", ArrayType(IntegerType()))]))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts of at most ``BATCH_BYTES`` together (or of one longer text)."""
    for batch in batches:
        _, offsets = texts(batch.column(1))
        for a, b in pieces(offsets, BATCH_BYTES):
            yield batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a).fill_null("").to_pylist()


def token_digests(docs: DataFrame, vocabulary: BytePairs) -> DataFrame:
    """Token count and SHA-256 digests of the ids and of the text decoded from them, for every row.

    Columns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas) and ``decoded_sha256`` (of the decoded bytes), both in lowercase
    hexadecimal digits.  A null text counts as empty.
    """
    decimal = [str(k) for k in range(vocabulary.size)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, rows in _rows(batches):
            out = [(len(ids), hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest(),
                    hashlib.sha256(vocabulary.decode(ids)).hexdigest()) for ids in vocabulary.encode_texts(rows)]
            yield pa.RecordBatch.from_arrays([doc_ids, *map(pa.array, zip(*out))],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = StructType([docs.schema["doc_id"], StructField("n_tokens", LongType()),
                         StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text decoded from them.

    ``tokenizer_dir`` holds the rank file; it defaults to the environment variable ``TOKENIZER_DIR``.
    """
    vocabulary = BytePairs.read(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return token_digests(spark.read.parquet(table_path(data_dir, "documents")), vocabulary)
