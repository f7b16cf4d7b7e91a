"""A Merkle manifest of a corpus: one root for all documents, and a proof for each.

Documents are leaves, ordered by id within their source; every three
neighbouring nodes of a level become the hash of their concatenated digests,
until one node is left per source.  The sources' nodes are joined to one root in
the same way.

Work is done in aligned blocks of 3^5 nodes.  A block keeps each of its levels
as one string of 64-digit hashes, so parents are hashes of fixed-width
substrings, and a node's siblings are the substrings beside its own.  The
blocks' top nodes are the leaves of the next round.  A source that holds most
documents is thus spread over as many tasks as it has blocks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timecover.llm.work import written
from timecover.operators.common import checked_broadcast

FANOUT = 3
BLOCK_LEVELS = 5
DIGITS = 64
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def record_hash(*values: Column) -> Column:
    """SHA-256 of values that can't be shifted into one another: each is ``<bytes>:<text>``, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def numbered(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place`` (from 0, in ``order`` within ``key``) and ``height``, the levels above the key's leaves.

    Rows are sorted over all tasks; only one count per task and key is added up
    to tell how many come before, so no task sees a whole key.
    """
    rows = written(rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
                   .withColumn("row", F.monotonically_increasing_id()), "sorted-nodes")
    rows = rows.withColumn("task", F.shiftright("row", 33))
    runs = rows.groupBy(key, "task").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    before, all_of_key = Window.partitionBy(key).orderBy("task"), Window.partitionBy(key)
    powers = F.array(*(F.lit(FANOUT ** k) for k in range(40)))
    runs = runs.select(key, "task", (F.sum("rows").over(before) - F.col("rows") - F.col("first")).alias("shift"),
                       F.sum("rows").over(all_of_key).alias("size"))
    runs = runs.withColumn("height", F.size(F.filter(powers, lambda p: p < F.col("size"))))
    return (rows.join(checked_broadcast(runs), [key, "task"]).withColumn("place", F.col("row") + F.col("shift"))
            .drop("row", "task", "shift", "size"))


def _parents(level: Column) -> Column:
    """The level above: the hash of every run of three nodes; the last run may be shorter."""
    width = FANOUT * DIGITS
    runs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / width).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * width + 1, F.lit(width)), 256)), "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes (key, place, height, hash and more) gathered by aligned block, with the block's levels from the bottom up."""
    more = [c for c in nodes.columns if c not in ("key", "place", "height")]
    block = F.floor(F.col("place") / F.lit(FANOUT ** BLOCK_LEVELS)).alias("block")
    gathered = nodes.groupBy("key", "height", block).agg(F.array_sort(F.collect_list(F.struct("place", *more))).alias("nodes"))
    bottom = F.array_join(F.col("nodes.hash"), "").cast("binary")
    steps = F.filter(F.array(*map(F.lit, range(BLOCK_LEVELS))), lambda k: k < F.col("height"))
    levels = F.aggregate(steps, F.array(bottom), lambda known, _: F.concat(
        known, F.array(_let(F.element_at(known, -1), _parents))))
    return gathered.withColumn("levels", levels)


def _with_tops(nodes: DataFrame) -> DataFrame:
    """Blocks of ``nodes`` with ``top``, the hash their key ends in, and ``above``, the siblings on the way from the block to it."""
    blocks = written(_blocks(nodes), "blocks")
    top = F.element_at("levels", -1).cast("string")
    path = F.array().cast("array<struct<before:string,after:string>>")
    low = blocks.where(F.col("height") <= BLOCK_LEVELS).withColumns({"top": top, "above": path})
    high = blocks.where(F.col("height") > BLOCK_LEVELS)
    if high.isEmpty():
        return low
    tops = high.select("key", F.col("block").alias("place"), (F.col("height") - BLOCK_LEVELS).alias("height"), top.alias("hash"))
    above = _proven(_with_tops(tops)).select("key", F.col("place").alias("block"), "top", F.col("path").alias("above"))
    return low.unionByName(high.join(checked_broadcast(above), ["key", "block"]))


def _proven(blocks: DataFrame) -> DataFrame:
    """Each node of the blocks with ``path``: the hashes before and after it, level by level up to ``top``."""
    def beside(place: Column, level: Column, k: Column) -> Column:
        at = F.floor(F.pmod(place, F.lit(FANOUT ** BLOCK_LEVELS)) / F.pow(F.lit(FANOUT), k)).cast("int")
        own = at % FANOUT
        part = lambda first, n: F.substring(level, first * DIGITS + 1, n * DIGITS).cast("string")
        return F.struct(part(at - own, own).alias("before"), part(at + 1, FANOUT - 1 - own).alias("after"))

    inner = lambda levels, place: F.transform(F.slice(levels, 1, F.size(levels) - 1), lambda level, k: beside(place, level, k))
    others = [c for c in blocks.columns if c not in ("key", "top", "above", "levels", "nodes", "height", "block")]
    found = blocks.select("key", "top", "above", "levels", *others, F.explode("nodes").alias("node"))
    return found.select("key", "top", *others, "node.*", F.concat(inner(F.col("levels"), F.col("node.place")), "above").alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` and its proof lead to."""
    return F.aggregate(path, leaf, lambda h, s: F.sha2(F.concat(s["before"], h, s["after"]), 256))


def manifest(leaves: DataFrame) -> DataFrame:
    """``leaves`` (doc_id, source, hash and more) with ``subroot``, ``root`` and ``path``.

    ``path`` is the proof: for each level up to the root, the sibling hashes
    before and after the own node.  ``folded(hash, path)`` gives ``root`` again
    as long as nothing was changed.  Null is a source of its own, which comes
    first; sources are in order of their UTF-8 bytes.  Rows that share an id are
    ordered by hash.  No rows give no manifest.
    """
    more = [c for c in leaves.columns if c not in ("doc_id", "source", "hash")]
    # Null sorts before all names, the empty one too.
    key = F.coalesce(F.concat(F.lit("1"), F.col("source")), F.lit("0"))
    keyed = leaves.select(key.alias("key"), "doc_id", "hash", *more)
    blocks = _with_tops(numbered(keyed, "key", ["doc_id", "hash"]))
    subroots = blocks.where(F.col("block") == 0).select(F.lit("").alias("key"), F.col("key").alias("of"), F.col("top").alias("hash"))
    roots = _proven(_with_tops(numbered(subroots, "key", ["of"]))).select(
        F.col("of").alias("key"), F.col("top").alias("root"), F.col("path").alias("last"))
    whole = blocks.join(checked_broadcast(roots), "key").withColumn("above", F.concat("above", "last")).drop("last")
    source = F.when(F.col("key") != "0", F.col("key").substr(F.lit(2), F.length("key")))
    return _proven(whole).select("doc_id", source.alias("source"), "hash", *more, F.col("top").alias("subroot"), "root", "path")


def checked(docs: DataFrame, tampered: Column, condition: Column) -> DataFrame:
    """The manifest of ``docs``, tried out on texts that were changed afterwards.

    Where ``condition`` holds, the text is replaced by ``tampered``; each
    document's proof is then followed from the leaf that its text now has.
    Columns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of all
    siblings, from the leaf up and left to right), ``folded_root`` and
    ``verified``: whether the proof still leads to the root.
    """
    now = F.when(condition, record_hash(*(tampered if c == "text" else F.col(c) for c in FIELDS)))
    leaves = written(docs.select("doc_id", "source", record_hash(*map(F.col, FIELDS)).alias("hash"), now.alias("now")), "leaves")
    proven = manifest(leaves)
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    found = proven.select("doc_id", F.col("hash").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                          folded(F.coalesce("now", "hash"), F.col("path")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
