import hashlib
from collections import Counter

from timecover.llm.repeats import _in_parts, covered, repeat_digests, repeated_windows, without_repeats


def removed(rows, length):
    """Bytes to remove from each text, by looking every string up; rows are in order of their id."""
    seen, out = {}, []
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        data = (text or "").encode()
        cut = set()
        for k in range(len(data) - length + 1):
            first = seen.setdefault(data[k:k + length], (i, k))
            if first != (i, k):
                cut.update(range(k, k + length))
        out.append((i, data, cut))
    return out


def digests(rows, length=100):
    for i, data, cut in removed(rows, length):
        spans = sum(k - 1 not in cut for k in cut)
        kept = bytes(b for k, b in enumerate(data) if k not in cut)
        yield i, len(data), len(cut), spans, hashlib.sha256(kept).hexdigest()


def test_matches_brute_force(docs, rows):
    assert Counter(map(tuple, repeat_digests(docs).collect())) == Counter(digests(rows))


def test_periodic_text_and_lengths_around_the_limit(spark):
    rows = [(1, "ab" * 300), (2, "x" * 99), (3, "x" * 100), (4, "x" * 101), (5, "y" + "ab" * 60), (6, "x" * 100 + "z"),
            (7, "q" * 50 + "ab" * 50)]
    got = repeat_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, got)) == Counter(digests(rows))


def test_cut_texts_keep_whole_characters_and_all_columns(spark, docs, no_docs, rows):
    cut = without_repeats(docs)
    assert cut.schema == docs.schema and cut.count() == len(rows)
    long = "é" * 400
    left = {r.doc_id: r.text for r in without_repeats(spark.createDataFrame(
        [(1, "a" + long), (2, "b" + long + "c"), (3, None)], "doc_id long, text string")).collect()}
    assert left[2] == "bc" and left[3] is None and set(left[1]) == {"a", "é"}
    assert without_repeats(no_docs).count() == repeat_digests(no_docs).count() == 0


def test_a_passage_in_many_surroundings_is_compared_in_parts(spark):
    """Made-up texts that share one passage, each with its own text around it."""
    word = lambda k: hashlib.sha256(str(k).encode()).hexdigest()
    rows = [(k, f"{word(k)}{word(-1)}{word(-2)}{word(k % 7 + 1000)}{word(-k - 5)}") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    spans = {}
    for r in repeated_windows(docs, part_runs=20).collect():
        spans.setdefault(r.doc, []).append({"start": r.place >> 16, "n": r.n})
    for i, data, cut in removed(rows, 100):
        assert {k for a, b in covered(len(data), spans.get(i), 100) for k in range(a, b)} == cut
    runs = spark.range(1000).selectExpr("if(id < 900, 1, id) anchor", "id doc", "id << 16 place", "1L n")
    sizes = {(r.anchor, r.part): r["count"] for r in _in_parts(runs, 20).groupBy("anchor", "part").count().collect()}
    assert max(sizes.values()) < 60 and sizes[950, -1] == 1
