"""Conversations as training text, with a mask that selects what the assistant said.

A turn becomes ``[INST]role[/INST]text</s>``.  The three control strings are
single tokens; where a role or text holds one, a backslash after its first
character keeps it apart, and comes off again when the text is read back.

A conversation is rendered whole and encoded once.  The lengths of its tokens
add up to the place of each, in bytes; places are sorted, so the tokens of each
assistant text are found by binary search for its two ends.  Control strings are token borders, so no token
lies half in a text, and a long conversation can be encoded in parts without
changing any token.
"""

from __future__ import annotations

import hashlib
import os
import re
from base64 import b64decode
from collections.abc import Iterable, Iterator
from itertools import groupby, zip_longest
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from timecover.llm.byte_pairs import SPLIT, BytePairs
from timecover.llm.work import written

RANKS_FILE = "byte_bpe_50k.tiktoken"
HEAD, BODY, END = "[INST]", "[/INST]", "</s>"
TRAINED_ROLE = "assistant"
# A longer conversation is formatted in parts of about this many characters, whole turns each.
PART_CHARS = 200_000

_TURN = re.compile(r"\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)
_PLAIN = re.compile(r"([\[<])(\\*)(/?INST\]|/s>)")
_ESCAPED = re.compile(r"([\[<])\\(\\*)(/?INST\]|/s>)")


def escaped(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def read_ranks(folder: str | None = None) -> bytes:
    """The vocabulary's rank file from ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


class Formatter:
    """Renders turns, encodes them and reads them back."""

    def __init__(self, ranks: bytes):
        self.known = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.controls = {token: len(self.known) + k for k, token in enumerate((HEAD, BODY, END))}
        self.tokenizer = Encoding("chat", pat_str=SPLIT, mergeable_ranks=self.known, special_tokens=self.controls)
        self.lengths = np.zeros(self.tokenizer.n_vocab, np.int64)
        for token, rank in [*self.known.items(), *self.controls.items()]:
            self.lengths[rank] = len(token)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.tokenizer.encode_to_numpy(text, allowed_special="all").astype(np.int32)
        except ValueError:  # white space that runs on for longer than the library's pattern search can go back
            parts = re.split(r"(\[/?INST\]|</s>)", text)
            ids = BytePairs(self.known).encode_texts(parts[::2])
            return np.array([i for own, control in zip_longest(ids, parts[1::2]) for i in (
                own + [self.controls[control]] if control else own)], np.int32)

    def format(self, turns: Iterable[tuple[str, str]]) -> tuple[str, np.ndarray, np.ndarray]:
        """Text, token ids and loss mask of some turns (role, text)."""
        pieces, trained = [], []
        for role, text in turns:
            pieces += HEAD + escaped(role) + BODY, escaped(text), END
            trained.append(role == TRAINED_ROLE)
        text = "".join(pieces)
        ids = self.encode(text)
        starts = np.cumsum(self.lengths[ids]) - self.lengths[ids]
        ends = np.cumsum([len(piece.encode()) for piece in pieces]).reshape(-1, 3)[np.array(trained, bool), :2]
        first, last = np.searchsorted(starts, ends).T
        change = np.zeros(len(starts) + 1, np.int64)
        np.add.at(change, first, 1)
        np.add.at(change, last, -1)
        return text, ids, np.cumsum(change[:-1]) > 0

    def trained_texts(self, ids: np.ndarray, loss: np.ndarray) -> list[str]:
        """The texts under the loss mask, decoded from their tokens; a control token ends each of them."""
        edges = np.flatnonzero(np.diff(np.concatenate([[False], loss, [False]])))
        return [unescaped(self.tokenizer.decode(ids[a:b].tolist())) for a, b in edges.reshape(-1, 2)]


def turns_of(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn, read from a formatted text."""
    return [(unescaped(role), unescaped(body)) for role, body in _TURN.findall(text)]


def _ordered(turns: DataFrame) -> DataFrame:
    """conv_id, role, text in order of turn, spread over tasks by ranges, so that a long conversation takes several tasks."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", "turn", "role", F.xxhash64("text")]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "role", "text")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, list[tuple[str, str]]]]:
    """Conversation, whether the part is known to be all of it, and the part's turns.

    A task can't tell whether its first and last conversation go on elsewhere.
    """
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    waiting = None
    for number, (conversation, own) in enumerate(groupby(rows, key=itemgetter(0))):
        if waiting:
            yield waiting
        turns, chars, whole = [], 0, number > 0
        for _, role, text in own:
            if turns and chars + len(text) > PART_CHARS:
                yield conversation, False, turns
                turns, chars, whole = [], 0, False
            turns.append((role, text))
            chars += len(text)
        waiting = conversation, whole, turns
    if waiting:
        yield waiting[0], False, waiting[2]


def formatted(turns: DataFrame, ranks: bytes) -> DataFrame:
    """Conversations (rows conv_id, turn, role, text) as text, token ids and loss mask.

    Columns ``conv_id``, ``part``, ``text``, ``token_ids`` and ``loss`` (one
    boolean per token, true for what the assistant said).  A conversation has
    one row; only a very long one, or one that lies on the border of two tasks,
    has several, which follow each other in order of ``part``.  A null role or
    text counts as empty; rows with the same turn number are ordered by role.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        formatter = Formatter(ranks)
        for conversation, _, own in _parts(batches):
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (conversation, *formatter.format(own))))], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("text", pa.string()), ("token_ids", pa.list_(pa.int32())), ("loss", pa.list_(pa.bool_()))])
    rows = _ordered(turns).mapInArrow(run, "conv_id long, text string, token_ids array<int>, loss array<boolean>")
    return rows.select("conv_id", F.monotonically_increasing_id().alias("part"), "text", "token_ids", "loss")


class Digest:
    """Counts and hashes of a conversation, fed part by part."""

    def __init__(self):
        self.n_turns = self.loss_chars = self.chars = 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, n_turns: int, turns: str, loss: str, chars: int) -> None:
        self.n_turns += n_turns
        self.turns.update(turns.encode())
        self.loss.update(loss.encode())
        self.loss_chars += len(loss)
        self.chars += chars

    def row(self) -> tuple:
        return self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


_DIGESTS = [("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
            ("formatted_chars", pa.int64())]
_DIGEST_COLUMNS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def read_back(turns: DataFrame, ranks: bytes) -> DataFrame:
    """What the formatted conversations hold, read from their text and their masked tokens.

    Columns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break,
    text and line break of every turn), ``loss_chars`` and ``loss_sha256`` (of
    all text under the loss mask) and ``formatted_chars``.  A conversation that
    one task sees whole is digested there; only the parts of others are
    brought together, and then hashed one after another without being held.
    """
    schema = pa.schema([("conv_id", pa.int64()), *_DIGESTS, ("turns", pa.string()), ("loss", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        formatter = Formatter(ranks)
        for conversation, whole, own in _parts(batches):
            text, ids, mask = formatter.format(own)
            found = turns_of(text)
            content = len(found), "".join(f"{role}\n{said}\n" for role, said in found), "".join(formatter.trained_texts(ids, mask)), len(text)
            if whole:
                digest = Digest()
                digest.add(*content)
                row = conversation, *digest.row(), None, None
            else:
                row = conversation, content[0], None, None, None, content[3], content[1], content[2]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, schema.types)], schema=schema)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for conversation, parts in groupby(rows, key=itemgetter(0)):
            digest = Digest()
            for part in parts:
                digest.add(*part[1:])
            row = conversation, *digest.row()
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, schema.types)], schema=pa.schema(list(schema)[:6]))

    parts = _ordered(turns).mapInArrow(run, f"conv_id long, {_DIGEST_COLUMNS}, turns string, loss string")
    parts = written(parts.withColumn("part", F.monotonically_increasing_id()), "chat-parts")
    split = (parts.where("turns is not null").repartition("conv_id").sortWithinPartitions("conv_id", "part")
             .select("conv_id", "n_turns", "turns", "loss", "formatted_chars").mapInArrow(join, f"conv_id long, {_DIGEST_COLUMNS}"))
    return parts.where("turns is null").select(*split.columns).unionByName(split)
