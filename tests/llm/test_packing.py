import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from timecover.llm import packing
from timecover.llm.flat import texts
from timecover.llm.packing import TOKENIZER_FILE, PartIds, encode_parts, packed, read_tokenizer, word_parts


def test_every_token_lies_in_one_piece_and_sequences_are_full(docs, no_docs, rows):
    size = 256
    found = packed(docs, read_tokenizer(), size).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    want = sorted(tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for _, t in rows)
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id, r.doc_tokens].append((r.start, ids))
    joined = [tuple(x for _, ids in sorted(p) for x in ids) for p in texts.values()]
    assert sum(map(len, joined)) == sum(map(len, want))
    assert {t for (i, _), t in zip(texts, joined) if i != 7} <= set(want)
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        total = sum(n for _, n in parts)
        assert total <= size and total.bit_count() == 1
    assert packed(no_docs, read_tokenizer()).count() == 0


def test_related_documents_share_sequences(spark):
    table = [(k, " ".join(f"{'river' if k % 2 else 'engine'} {word}" for word in ("water", "stone", "wheel"))) for k in range(40)]
    found = packed(spark.createDataFrame(table, "doc_id long, text string").coalesce(1), read_tokenizer(), 16).collect()
    kinds = defaultdict(list)
    for r in found:
        kinds[r.sequence_id].append(r.doc_id % 2)
    pure = [len(set(k)) == 1 for k in kinds.values() if len(k) > 1]
    assert sum(pure) > 0.7 * len(pure)


def test_related_documents_of_different_shards_share_sequences(spark):
    """Made-up texts on 40 topics; the four on one topic stand far apart in the table."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=9))
    topics = [[word() for _ in range(12)] for _ in range(40)]
    table = [(k, " ".join(rng.sample(topics[k % 40], 8))) for k in range(160)]
    docs = spark.createDataFrame(table, "doc_id long, text string").repartitionByRange(4, "doc_id")
    found = packed(docs, read_tokenizer(), 128, 1500).collect()
    assert {r.doc_id for r in found} == set(range(160))
    topics_of = defaultdict(list)
    for r in found:
        topics_of[r.sequence_id].append(r.doc_id % 40)
    shared = [len(set(t)) < len(t) for t in topics_of.values() if len(t) > 1]
    assert sum(shared) > 0.7 * len(shared)


def test_parts_are_tokenized_as_in_a_text():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    for parts in (["", "Don't", "x\ny", "ÉTÉ", "12,5", "<|endoftext|>", "日本", ""], ["a\0b", "\0", "c"]):
        ids, counts = encode_parts(tokenizer, parts)
        want = [tokenizer.encode(p, add_special_tokens=False).ids for p in parts]
        assert counts.tolist() == list(map(len, want)) and ids.tolist() == [i for w in want for i in w]


def test_whole_texts_have_the_library_s_ids():
    rng = random.Random(3)
    signs = [*"aBstSé'’<=.!7٣½_|-\0İΣß漢字😀ﬁ \n\t\r\x0b\x1c\x85\u0301\u0338\u200d\u212a", "re", "'ll", "<|endoftext|>"]
    made_up = ["".join(rng.choices(signs, k=rng.randrange(14))) for _ in range(5000)]
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokenizer.encode_special_tokens = True
    known = PartIds(read_tokenizer())
    for some in (made_up[:3000], made_up[2000:]):
        found = known.of(word_parts(*texts(pa.array(some))))
        assert [f.tolist() for f in found] == [e.ids for e in tokenizer.encode_batch(some, add_special_tokens=False)]


def test_frequent_parts_are_remembered_and_rare_ones_forgotten(monkeypatch):
    """Made-up texts of two common words and many that come up once."""
    monkeypatch.setattr(packing, "KNOWN_PARTS", 100)
    encoded = []
    monkeypatch.setattr(packing, "encode_parts", lambda encoder, parts: encoded.extend(parts) or encode_parts(encoder, parts))
    tokenizer = Tokenizer.from_str(read_tokenizer())
    known = PartIds(read_tokenizer())
    topics = packing.Topics(np.ones(10), tokenizer.get_vocab_size())
    for k in range(40):
        rare = " ".join(chr(97 + k % 26) * (j + 2) + chr(98 + k // 26) for j in range(20))
        text = f"river {rare} engine river"
        (ids,) = known.of([text.encode().split()])
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert np.allclose(known.vectors(topics.terms), packing.unit(topics.terms[ids].sum(axis=0, keepdims=True)), atol=1e-4)
        assert len(known.numbers) <= 100 + 22
    assert encoded.count("river") == encoded.count("engine") == 1
