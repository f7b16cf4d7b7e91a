import hashlib
import os
import random

import pytest
import tiktoken

from timecover.llm.byte_pairs import RANKS_FILE, SPLIT, BytePairs, encoded, token_digests


@pytest.fixture(scope="module")
def vocabulary():
    return BytePairs.read(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


@pytest.fixture(scope="module")
def encode(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens) if token}
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def test_same_ids_as_the_library_on_odd_texts(vocabulary, encode):
    rng = random.Random(2)
    texts = ["", " ", "   x", "x \n \ny ", "a  b   c\t d", "a" * 5001, "ab" * 3000, "日本語🎉🎉", "don't we'll 12345 ###",
             *("".join(rng.choice("abcé ñ1!\n日") for _ in range(200)) for _ in range(300))]
    found = list(vocabulary.encode_texts(texts))
    assert found == [encode(t) for t in texts]
    assert [vocabulary.decode(ids).decode() for ids in found] == texts


def test_digests_of_every_row(docs, no_docs, rows, vocabulary, encode):
    want = sorted((str(i), len(encode(t or "")), hashlib.sha256(",".join(map(str, encode(t or ""))).encode()).hexdigest(),
                   hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)
    assert sorted((str(r[0]), *r[1:]) for r in token_digests(docs, vocabulary).collect()) == want
    assert token_digests(no_docs, vocabulary).count() == encoded(no_docs, vocabulary).count() == 0
    assert {r.doc_id: r.token_ids for r in encoded(docs, vocabulary).collect()}[58] == encode("x")


def test_vocabulary_with_unreachable_token_is_refused():
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 256}
    with pytest.raises(ValueError):
        BytePairs(ranks)
