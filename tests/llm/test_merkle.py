"""The manifest against one built with hashlib, level by level."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from timecover.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, hash int, key string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row[0], row[1], row[2], row[3], text]
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The top of a list of hashes, and for each the siblings before and after it, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i - i % 3
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 3])))
        nodes = [sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        at = [i // 3 for i in at]
    return nodes[0], paths


def expected(rows):
    tops, found = {}, {}
    for source in sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted(((r[0], leaf(r, r[4]), r) for r in rows if r[1] == source), key=lambda x: x[:2])
        tops[source], paths = climb([x[1] for x in own])
        found[source] = list(zip(own, paths))
    root, upper = climb(list(tops.values()))
    for (source, own), last in zip(found.items(), upper):
        for (doc_id, original, row), path in own:
            text = row[4]
            if text is not None and zlib.crc32(str(doc_id).encode()) % 2 == 0:
                text = text.replace("\n", "")
            top = leaf(row, text)
            for before, after in path + last:
                top = sha(before, top, after)
            yield (doc_id, original, tops[source], root, sha(*(b + a for b, a in path + last)), top, top == root)


def found(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "own") for r in rows], SCHEMA)
    return merkle.checked(docs, F.translate("text", "\n", ""), F.crc32(F.col("doc_id").cast("string")) % 2 == 0)


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "": 4, "a": 10, "é": 1, "z": 28}, {"hot": 800, "b": 243, "c": 244, None: 1}])
def test_manifest_equals_one_built_step_by_step(spark, sizes):
    rows = [(7 * i - 50, source, None if i % 5 else "en", i, None if i % 11 == 3 else f"té{i}\n" * (i % 4))
            for source, n in sizes.items() for i in range(n)]
    got = sorted(map(tuple, found(spark, rows).collect()))
    assert got == sorted(expected(rows))
    assert all(r[6] for r in got if zlib.crc32(str(r[0]).encode()) % 2)


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, "a", "en", 3, "x\ny"), (1, "a", "en", 3, "x\ny"), (1, "a", "en", 3, "z"), (2, None, None, None, None)]
    assert sorted(map(tuple, found(spark, rows).collect())) == sorted(expected(rows))
    assert found(spark, []).collect() == []


def test_more_rounds_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", 1)
    rows = [(i, "s" + str(i % 2), "en", 1, f"{i}\n") for i in range(60)]
    assert sorted(map(tuple, found(spark, rows).collect())) == sorted(expected(rows))
