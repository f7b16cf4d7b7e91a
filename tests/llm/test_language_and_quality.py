import os
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from timecover.llm import language
from timecover.llm.flat import pieces, texts
from timecover.llm.importance import keep_good, kth_largest, quality_sample, resample, toxic_words, word_hashes
from timecover.llm.language import document_languages, fit, identify, keep_identified
from timecover.llm.line_labels import COUNTS, document_quality, label_lines


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    return spark.read.parquet(f"{folder}/labels.parquet").toPandas(), folder


def test_held_out_languages_are_told(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = document_languages(spark, folder).toPandas()
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").toPandas()
    found = found.merge(truth, on="doc_id")
    assert (found.held_out == found.doc_id.map(lambda i: zlib.crc32(str(i).encode()) % 4 == 2)).all()
    assert (found.lang == found.lang_pred)[found.held_out & found.lang.notna()].mean() > 0.98
    assert found.score.between(0, 1).all()


def test_profiles_of_many_texts_take_little_memory():
    """Made-up texts of 4 MB together, with nearly all letter triples there are."""
    letters = np.random.default_rng(3).choice(np.frombuffer(b"abcdefghijklmnopqrstuvwxyz ", np.uint8), 4_000_000)
    offsets = np.arange(0, len(letters) + 1, 2500)
    language.grams(letters[:10], np.array([0, 10]))
    tracemalloc.start()
    for a, b in pieces(offsets, language.PIECE_BYTES):
        codes, text = language.grams(letters[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        assert language.profiles(text, codes, b - a).shape == (b - a, language.DIMENSIONS)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6


def test_language_of_odd_rows(docs, no_docs, rows):
    found = identify(docs, fit(docs)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.lang_pred, r.score) for r in found}[55] == ("und", 0.0)
    assert {r.lang_pred for r in found} == {"und", "xx"}
    assert {r.lang_pred for r in identify(docs, {}).collect()} == {"und"}
    assert fit(no_docs) == {} and keep_identified(no_docs).count() == 0
    kept = keep_identified(docs)
    assert kept.columns == docs.columns and not {55, 56, 57} & {r.doc_id for r in kept.collect()}


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
    again = {j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(k, k + 8)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(again))


def test_counts_of_lines_and_repeats(spark, docs, no_docs, rows):
    odd = [(1, "a b\n\na b\n a b\nc | d #\n"), (2, "one two three four five six seven eight " * 3), (3, " x y z")]
    more = spark.createDataFrame(odd, "doc_id long, text string")
    for table, source in ((docs, rows), (more, odd)):
        found = label_lines(table, None).collect()
        assert Counter((r.doc_id, *(r[c] for c in COUNTS)) for r in found) == Counter((i, *plain_counts(t)) for i, t in source)
        assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in found)
    assert label_lines(no_docs, None).count() == 0


def test_line_labels_agree_with_quality_labels(spark, labelled):
    labels, folder = labelled
    found = document_quality(spark, folder).toPandas().merge(labels, on="doc_id")
    rest = found[~found.base_failed]
    assert rest.kept[rest.quality == 1].mean() > 0.98 and rest.kept[rest.quality == 0].mean() < 0.05


def test_sampling_keeps_good_documents(spark, labelled):
    labels, folder = labelled
    found = quality_sample(spark, folder).toPandas().merge(labels, on="doc_id")
    good = (found.quality == 1) & (found.toxic == 0)
    assert found.selected[good].mean() > 0.97 and found.selected[found.quality == 0].mean() < 0.1


def test_toxic_documents_are_not_selected(spark, labelled):
    labels, folder = labelled
    learned, held_out = labels[labels.doc_id % 4 != 0], labels[labels.doc_id % 4 == 0]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = resample(docs, spark.createDataFrame(learned)).toPandas().merge(held_out, on="doc_id")
    good = found.quality == 1
    assert found.selected[good & (found.toxic == 1)].mean() < 0.15
    assert found.selected[good & (found.toxic == 0)].mean() > 0.98
    assert found.selected[~good].mean() < 0.12


def test_copies_of_a_toxic_text_do_not_make_its_words_toxic(spark):
    # Made-up texts: "zork" stands for an insult, "plim" and its neighbours for one text that was copied often.
    rng = np.random.default_rng(4)
    text = lambda: " ".join(f"w{k}" for k in rng.integers(0, 400, 30))
    rows = [(text(), 0) for _ in range(600)]
    rows += [(f"{text()} zork {text()}", 1) for _ in range(40)] + [(f"{text()} fine plim fine", 1)] * 40
    words, ratio = toxic_words(spark.createDataFrame(rows, "text string, is_toxic int"))
    found = word_hashes(*texts(pa.array(["Zork plim w1"])))[0]
    assert np.isin(found, words).tolist() == [True, False, False] and len(words) == 1 and ratio[0] > 2
    assert len(toxic_words(spark.createDataFrame(rows[:9], "text string, is_toxic int"))[0]) == 0


def test_sampling_of_odd_rows(spark, docs, no_docs):
    labels = spark.createDataFrame([(k, k % 2, 0) for k in range(30)] + [(None, 1, 0), (3, None, None), (3, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    found = resample(docs, labels)
    assert found.count() == docs.count()
    assert not [r for r in found.collect() if r.selected and r.doc_id in (55, 56, 57)]
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.count() == found.where("selected").count()
    assert resample(no_docs, labels).count() == keep_good(no_docs, labels.limit(0)).count() == 0


def test_weights_of_texts_without_any_word_are_numbers_too(spark):
    # Made-up texts: the first fills one piece of its batch, so the word-free one is weighed alone.
    docs = spark.createDataFrame([(1, "ab " * 700_000), (2, " ")], "doc_id long, text string").coalesce(1)
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    assert {r.doc_id: (r.log_weight is None, r.toxic_weight, r.selected) for r in resample(docs, labels).collect()} == {
        1: (False, 0.0, True), 2: (True, 0.0, False)}


def test_kept_documents_beside_texts_without_any_word(spark):
    # Made-up texts, as above: the word-free one is weighed alone, with all columns of its row.
    docs = spark.createDataFrame([(1, "ab " * 700_000, "x"), (2, " ", "y")], "doc_id long, text string, lang string").coalesce(1)
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    assert [(r.doc_id, len(r.text), r.lang) for r in keep_good(docs, labels).collect()] == [(1, 2_100_000, "x")]


def test_kth_largest(spark):
    values = np.random.default_rng(3).integers(-10**12, 10**12, 500).tolist() + [5] * 20
    table = spark.createDataFrame([(v,) for v in values], "v long")
    assert [kth_largest(table, "v", k) for k in (1, 17, 260, 520, 521, 0)] == [
        *(sorted(values, reverse=True)[k - 1] for k in (1, 17, 260, 520)), None, None]
