"""Document fingerprints by one-permutation MinHash, in SQL functions only.

Each five-word shingle is hashed once.  The top bits of a hash choose a bin and
a bin keeps its smallest hash.  An empty bin borrows from a bin with content:
each empty bin has its own random order of all bins and takes the first that
isn't empty, so two texts borrow alike as far as their bins are alike.  Eight
low-order bits of every bin are stored; the likeness of two fingerprints is the
share of equal bins, corrected for bins that are equal by chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timecover.operators.common import evaluate_once
from timecover.sources.tables import table_path

SHINGLE_WORDS = 5
BIN_BITS = 7
STORED_BITS = 8
# Bytes of text whose rows are put in order together.
RANGE_BYTES = 8_000_000

_BINS_PER_WORD = 64 // STORED_BITS


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _bin(h: Column) -> Column:
    return F.shiftrightunsigned(h, 64 - BIN_BITS)


def _shingle_hashes(words: Column) -> Column:
    """Hashes of all shingles; a text with fewer words is one shingle."""
    last = F.size(words) - SHINGLE_WORDS
    each = F.transform(F.sequence(F.lit(0), last),
                       lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS))))
    return F.when(last >= 0, each).otherwise(F.array(F.xxhash64(F.array_join(words, " "))))


def _full_bins(kept: Column) -> Column:
    """``(bin, value)`` for every bin, in order, from the smallest hashes of the bins with content."""
    empty = F.array_except(F.sequence(F.lit(0).cast("long"), F.lit((1 << BIN_BITS) - 1).cast("long")),
                           F.transform(kept, _bin))
    lend = lambda j: F.array_min(F.transform(kept, lambda h: F.struct(F.xxhash64(j, _bin(h)).alias("turn"), h.alias("h"))))
    own = F.transform(kept, lambda h: F.struct(_bin(h).alias("bin"), h.alias("value")))
    lent = F.transform(empty, lambda j: F.struct(j.alias("bin"), lend(j)["h"].alias("value")))
    return F.sort_array(F.concat(own, lent))


def sketch(text: Column) -> Column:
    """The fingerprint of a non-null text as an array of 64-bit integers, eight bins in each."""
    words = F.filter(F.split(text, "[ \\t\\n\\x0B\\f\\r]+"), lambda w: w != "")
    smallest = lambda hashes: F.filter(hashes, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(hashes, i - 1))))
    low = lambda b: F.xxhash64(b["value"], b["bin"]).bitwiseAND(F.lit((1 << STORED_BITS) - 1))
    pack = lambda bins: F.transform(
        F.sequence(F.lit(0), F.lit((1 << BIN_BITS) // _BINS_PER_WORD - 1)),
        lambda k: F.aggregate(F.slice(bins, k * _BINS_PER_WORD + 1, _BINS_PER_WORD), F.lit(0).cast("long"),
                              lambda sum_, b: F.shiftleft(sum_, STORED_BITS).bitwiseOR(low(b))))
    hashes = _let(words, lambda w: F.sort_array(_shingle_hashes(w)))
    return _let(_let(_let(hashes, smallest), _full_bins), pack)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles (Jaccard) of two sketches, from 0 to 1."""
    def different(x: Column) -> Column:  # bytes that aren't zero
        for step in (4, 2, 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, step).bitwiseAND(F.lit(0x0101010101010101 * ((1 << 8 - step) - 1))))
        return F.bit_count(x.bitwiseAND(F.lit(0x0101010101010101)))

    unequal = F.aggregate(F.zip_with(a, b, lambda x, y: different(x.bitwiseXOR(y))), F.lit(0), lambda s, n: s + n)
    chance = 2.0 ** -STORED_BITS
    return F.greatest(F.lit(0.0), (1 - unequal / float(1 << BIN_BITS) - chance) / (1 - chance))


def as_text(sketched: Column) -> Column:
    """A sketch as lowercase hexadecimal digits, two per bin."""
    return F.lower(F.array_join(F.transform(sketched, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def with_next(rows: DataFrame, columns: list[str], n_ranges: int) -> DataFrame:
    """``rows`` with ``next_<column>``: the value in the row that follows by ``doc_id``; the first follows the last.

    Null ids come last, rows that share an id in order of their text's hash.
    Rows are dealt out by ranges of ids, and the first id of each range goes to
    the range before as well, so no task sees more than its range.
    """
    rows = rows.withColumn("place", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)))
    quantiles = F.percentile_approx("place", [k / n_ranges for k in range(1, n_ranges)] or [0.5], 100 * n_ranges)
    lowest, found = rows.agg(F.min("place"), quantiles).first()
    if lowest is None:
        return rows.select(*(c for c in rows.columns if c != "place"), *(F.col(c).alias(f"next_{c}") for c in columns))
    firsts = sorted({lowest, *(found if n_ranges > 1 else [])})
    table, last = F.array(*map(F.lit, firsts)), len(firsts) - 1
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(firsts).bit_length()))))
    own = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(table, at + step) <= F.col("place"), at + step).otherwise(at))
    placed = rows.withColumn("range", own).withColumn("copy", F.explode(F.when(
        F.col("place") == F.get(table, F.col("range")), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    before = F.when(F.col("range") == 0, F.lit(last)).otherwise(F.col("range") - 1)
    placed = placed.withColumn("range", F.when(F.col("copy") == 0, F.col("range")).otherwise(before))
    order = Window.partitionBy("range").orderBy("copy", "place", F.xxhash64("text"))
    return placed.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns)).where("copy = 0").drop(
        "place", "range", "copy")


def compared(docs: DataFrame) -> DataFrame:
    """Fingerprints of every row's text and of an edited text, and their likeness.

    The edited text has its last quarter replaced by as many first characters
    of the next document.  Columns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``
    (likeness to the next document).  A null text counts as empty; empty texts
    are alike.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(rows.withColumn("sketch", sketch(F.col("text"))), ["text", "sketch"], 1 + size // RANGE_BYTES)
    cut = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), F.length("text") - cut), F.col("next_text").substr(F.lit(1), cut))
    both = paired.select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "sketch",
                         "next_sketch").withColumn("edited_sketch", sketch(F.col("edited")))
    return evaluate_once(both, "edited_sketch").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """MinHash fingerprints of every document and of its edited text, with their likeness."""
    return compared(spark.read.parquet(table_path(data_dir, "documents")))
