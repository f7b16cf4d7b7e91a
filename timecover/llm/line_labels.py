"""Keeping documents by the share of their lines that read as content.

A linear-chain conditional random field labels the lines of a text as content
or boilerplate: each line's signs speak for one label, neighbouring lines pull
each other, and Viterbi decoding finds the best labelling of the whole
sequence.  It is fitted on documents with a quality label, whose lines take
that label.  Plain counts of words, symbols and repeats go before it as base
rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField

from timecover.llm.columns import with_text_columns
from timecover.llm.flat import mix, pieces, prefix_hashes, span_hashes, texts, words
from timecover.sources.tables import table_path

# The field is fitted on at most this many labelled documents, chosen by a hash of doc_id.
LABELLED_DOCS = 4_000
LEAST_WORDS = 20
LEAST_CONTENT = 0.5
WINDOW_WORDS = 8

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".!?:;\"')"]] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs twice or more."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order] = np.append(same, False) | np.append(False, same)
    return out


class Lines:
    """Counts of whole texts and of their lines that have a word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        n = self.n = len(offsets) - 1
        sums = prefix_hashes(data)
        starts, ends, before = words(data, offsets)
        self.n_words = np.diff(before)
        text = np.repeat(np.arange(n), self.n_words)
        salt = mix(np.arange(n, dtype=np.uint64) + np.uint64(1))
        count = lambda flags: np.append(0, np.cumsum(flags))
        lead, symbol = count((data & 0xC0) != 0x80), count(_SYMBOL[data])
        self.word_chars = np.bincount(text, weights=lead[ends] - lead[starts], minlength=n).astype(np.int64)
        self.n_symbols = np.diff(symbol[offsets])

        # Words in windows that the text has twice or more.
        word = span_hashes(sums, starts, ends)
        run = prefix_hashes_of(word)
        first = np.arange(max(0, len(word) - WINDOW_WORDS + 1))
        first = first[text[first] == text[first + WINDOW_WORDS - 1]] if len(first) else first
        window = span_hashes(run, first, first + WINDOW_WORDS) ^ salt[text[first]]
        twice = first[_repeated(window)]
        cover = np.bincount(twice, minlength=len(word) + 1) - np.bincount(twice + WINDOW_WORDS, minlength=len(word) + 1)
        self.n_repeat_words = np.bincount(text[np.cumsum(cover)[:-1] > 0], minlength=n)

        # Lines with a word.
        line_start = np.union1d(offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(data == 10) + 1)
        line_start = line_start[line_start < len(data)]
        breaks = data == 10
        edge = np.append(line_start[1:], len(data)) if len(line_start) else line_start
        line_end = edge - (breaks[edge - 1] if len(edge) else 0)
        per_line = np.searchsorted(starts, np.append(line_start, len(data)))
        has = np.diff(per_line) > 0
        a, b, w0, w1 = line_start[has], line_end[has], per_line[:-1][has], per_line[1:][has]
        self.text = text[w0]
        self.before = np.searchsorted(self.text, np.arange(n + 1))
        line = span_hashes(sums, a, b) ^ salt[self.text]
        fresh = np.zeros(len(line), bool)
        fresh[np.unique(line, return_index=True)[1]] = True
        self.n_dup_lines = np.bincount(self.text[~fresh], minlength=n)

        # Signs of each line; shares are of its words or bytes.
        self.words = w1 - w0
        number = np.repeat(np.arange(len(a)), self.words)
        own = np.zeros(len(number), bool)
        own[np.unique(word ^ mix(number.astype(np.uint64)), return_index=True)[1]] = True
        again = 1 - np.bincount(number[own], minlength=len(a)) / np.maximum(self.words, 1)
        size = np.maximum(b - a, 1)
        share = lambda sums: (sums[b] - sums[a]) / size
        capital, digit = count(_CAPITAL[data]), count(_DIGIT[data])
        marks = (symbol[b] - symbol[a]) / np.maximum(self.words, 1)
        self.signs = np.stack([
            np.ones(len(a)), marks > 0.05, marks > 0.5, share(capital) > 0.3, share(capital) > 0.6, share(digit) > 0.2,
            (again > 0.5) & (self.words > 8), (again > 0.8) & (self.words > 8), ~fresh, _STOP[data[ends[w1 - 1] - 1]],
            self.words < 4, self.words > 40], axis=1).astype(np.float64)

    def counts(self) -> list[np.ndarray]:
        return [np.asarray(getattr(self, name), np.int64) for name in COUNTS]


def prefix_hashes_of(values: np.ndarray) -> np.ndarray:
    """Running polynomial hash over 64-bit values, for ``span_hashes`` over windows of them."""
    powers = np.cumprod(np.append(np.uint64(1), np.full(len(values), np.uint64(0x9E3779B97F4A7C15))), dtype=np.uint64)
    return np.append(np.uint64(0), np.cumsum(values * powers[:-1], dtype=np.uint64))


class LineField:
    """Linear-chain conditional random field with two labels, 1 for content."""

    def __init__(self, weights: np.ndarray, links: np.ndarray) -> None:
        self.weights, self.links = weights, links

    @classmethod
    def fit(cls, signs: list[np.ndarray], labels: np.ndarray, steps: int = 150, penalty: float = 0.02) -> LineField:
        """Maximum likelihood by gradient steps (Adam); sequence k has label ``labels[k]`` on every line."""
        order = np.argsort([-len(s) for s in signs])
        signs, labels = [signs[k] for k in order], labels[order].astype(np.int64)
        longest, n, width = len(signs[0]), len(signs), signs[0].shape[1]
        alive = np.array([[t < len(s) for s in signs] for t in range(longest)]).sum(axis=1)
        steps_at = [np.stack([signs[k][t] for k in range(alive[t])]) for t in range(longest)]
        weights, links = np.zeros((width, 2)), np.zeros((2, 2))
        total = sum(map(len, signs))
        moments = [np.zeros(width * 2 + 4) for _ in range(2)]
        for step in range(1, steps + 1):
            score = [x @ weights for x in steps_at]
            forward, backward = [score[0]], [None] * longest
            for t in range(1, longest):
                forward.append(score[t] + np.logaddexp.reduce(forward[-1][:alive[t], :, None] + links, axis=1))
            after = np.zeros((n, 2))
            backward[-1] = after[:alive[-1]]
            for t in range(longest - 2, -1, -1):
                after = np.zeros((alive[t], 2))
                after[:alive[t + 1]] = np.logaddexp.reduce(
                    links + (score[t + 1] + backward[t + 1])[:, None, :], axis=2)
                backward[t] = after
            norm = np.logaddexp.reduce(forward[0] + backward[0], axis=1)
            g_weights, g_links = -penalty * total * weights / 100, -penalty * total * links
            for t in range(longest):
                m = alive[t]
                g_weights += steps_at[t].T @ (np.eye(2)[labels[:m]] - np.exp(forward[t] + backward[t] - norm[:m, None]))
                if t:
                    both = forward[t - 1][:m, :, None] + links + (score[t] + backward[t])[:, None, :] - norm[:m, None, None]
                    g_links += np.diag(np.bincount(labels[:m], minlength=2)) - np.exp(both).sum(axis=0)
            gradient = np.concatenate([g_weights.ravel(), g_links.ravel()]) / total
            moments[0] = 0.9 * moments[0] + 0.1 * gradient
            moments[1] = 0.99 * moments[1] + 0.01 * gradient**2
            move = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
            weights, links = weights + move[:-4].reshape(-1, 2), links + move[-4:].reshape(2, 2)
        return cls(weights, links)

    def decode(self, signs: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The best labelling (Viterbi) of each sequence of lines; sequence k begins at line ``before[k]``."""
        lengths = np.diff(before)
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = before[:-1][order], lengths[order]
        score, labels = signs @ self.weights, np.zeros(len(signs), np.int64)
        came = np.zeros((len(signs), 2), np.int64)
        longest = int(lengths[0]) if len(lengths) else 0
        alive = np.searchsorted(-lengths, -np.arange(longest), "left")
        best = score[begins[:alive[0]]] if longest else score
        last = best.copy()
        for t in range(1, longest):
            m = alive[t]
            paths = best[:m, :, None] + self.links
            came[begins[:m] + t] = paths.argmax(axis=1)
            best = paths.max(axis=1) + score[begins[:m] + t]
            last[:m] = best
        if longest:
            at = last.argmax(axis=1)
            for t in range(longest - 1, -1, -1):
                m = alive[t]
                here = begins[:m] + t
                labels[here] = at[:m]
                at[:m] = came[here, at[:m]]
        return labels


def fit(docs: DataFrame, labels: DataFrame, labelled_docs: int = LABELLED_DOCS) -> LineField | None:
    """A field fitted on at most ``labelled_docs`` documents with a quality label; None without both kinds."""
    usable = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = texts(batch.column(0))
            for a, b in pieces(offsets):
                lines = Lines(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                signs = [lines.signs[x:y].ravel() for x, y in zip(lines.before, lines.before[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(signs, pa.list_(pa.float64())),
                                                  batch.column(1).slice(a, b - a).cast(pa.int64())], ["signs", "quality"])

    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "quality").mapInArrow(
        run, "signs array<double>, quality long").where(F.size("signs") > 0).toPandas()
    if rows["quality"].nunique() < 2:
        return None
    width = Lines(np.zeros(0, np.uint8), np.zeros(2, np.int64)).signs.shape[1]
    return LineField.fit([np.reshape(s, (-1, width)) for s in rows["signs"]], rows["quality"].to_numpy() == 1)


def label_lines(docs: DataFrame, field: LineField | None, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (``doc_id`` unless given), word and repeat counts and the verdict for every row.

    ``base_failed``: fewer than 20 words, or over 30 of 100 words in repeated
    windows.  ``content_share``: the share of words in lines labelled content
    (0 without words; 1 when there is no ``field``).  ``kept``: not
    ``base_failed`` and at least half content.  A null text counts as empty.
    """
    def compute(data: np.ndarray, offsets: np.ndarray) -> list:
        lines = Lines(data, offsets)
        good = field.decode(lines.signs, lines.before) == 1 if field else np.ones(len(lines.text), bool)
        share = np.bincount(lines.text, weights=lines.words * good, minlength=lines.n) / np.maximum(lines.n_words, 1)
        failed = (lines.n_words < LEAST_WORDS) | (100 * lines.n_repeat_words > 30 * lines.n_words)
        return [*lines.counts(), failed, share, ~failed & (share >= LEAST_CONTENT)]

    return with_text_columns(docs, compute, [*(StructField(c, LongType()) for c in COUNTS),
                                             StructField("base_failed", BooleanType()),
                                             StructField("content_share", DoubleType()),
                                             StructField("kept", BooleanType())], keep)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and repeat counts, share of content lines and the decision to keep, for every document."""
    docs, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    return label_lines(docs, fit(docs, labels))
