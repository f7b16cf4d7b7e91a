import hashlib
import re

import pytest
from pyspark.sql import functions as F

from timecover.llm.minhash import compared, likeness, sketch


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}


def share(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b)


@pytest.mark.parametrize("range_bytes", [8_000_000, 20_000])
def test_edited_texts_and_likeness_of_neighbours(docs, rows, monkeypatch, range_bytes):
    monkeypatch.setattr("timecover.llm.minhash.RANGE_BYTES", range_bytes)
    unique = {i: t or "" for i, t in rows if i not in (7, 8, None)}
    source = docs.where("doc_id is not null and doc_id not in (7, 8)")
    found = {r.doc_id: r for r in compared(source).collect()}
    assert sorted(found) == sorted(unique)
    order, errors = sorted(unique), []
    for k, i in enumerate(order):
        text, following = unique[i], unique[order[(k + 1) % len(order)]]
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        errors += [found[i].near_edited - share(text, edited), found[i].near_next - share(text, following)]
    assert max(map(abs, errors)) < 0.25 and sum(e * e for e in errors) / len(errors) < 0.05**2


def test_equal_texts_have_equal_fingerprints_and_every_row_comes_out(docs, no_docs, rows):
    found = compared(docs).collect()
    assert len(found) == len(rows) and compared(no_docs).count() == 0
    same = {r.fingerprint for r in found if r.doc_id in (3, 50, 51)}
    assert len(same) == 1 and len(same.pop()) == 256


def test_estimate_has_no_bias(spark):
    # Every pair has words of its own, so the errors are independent.
    texts = [(" ".join(f"{n}_{k}" for k in range(200)), " ".join(f"{n}_{k}" for k in range(n, 200 + n)), n)
             for n in range(0, 200)]
    pairs = spark.createDataFrame(texts, "a string, b string, n int")
    found = pairs.select("a", "b", likeness(sketch(F.col("a")), sketch(F.col("b"))).alias("near")).collect()
    assert abs(sum(r.near - share(r.a, r.b) for r in found) / len(found)) < 0.01
