import math
import re
from collections import Counter

import pytest

from timecover.llm.word_model import score


def expected(rows, order):
    """Stupid backoff from plain counters, without the text's own n-grams."""
    texts = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    grams = [[Counter(tuple(w[j - k:j + 1]) for j in range(k, len(w))) for k in range(order)] for w in texts]
    total = [sum((g[k] for g in grams), Counter()) for k in range(order)]
    n_all = total[0].total()
    for (i, _), w, own in zip(rows, texts, grams):
        sum_ = 0.0
        for j in range(len(w)):
            for k in range(min(order - 1, j), -1, -1):
                gram = tuple(w[j - k:j + 1])
                left = total[k][gram] - own[k][gram]
                if k == 0:
                    sum_ += math.log(max(left, 1) / max(n_all - len(w), 1))
                elif left:
                    sum_ += math.log(left / (total[k - 1][gram[:-1]] - own[k - 1][gram[:-1]]))
                    break
                else:
                    sum_ += math.log(0.4)
        yield str(i), len(w), round(sum_, 3)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_plain_counting(docs, rows, order, monkeypatch):
    monkeypatch.setattr("timecover.llm.word_model.SLICE_BYTES", 20_000)
    monkeypatch.setattr("timecover.llm.word_model.RANGE_BYTES", 30_000)
    got = [(str(r.doc_id), r.n_words, round(r.log_score, 3)) for r in score(docs, order).collect()]
    assert sorted(got) == sorted(expected(rows, order))


def test_empty_table_and_texts_without_words(docs, no_docs):
    assert score(no_docs).count() == 0
    found = {r.doc_id: r for r in score(docs).collect()}
    assert found[55].log_score == found[57].log_score == 0 and found[56].mean_log_score is None
