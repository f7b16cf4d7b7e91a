"""Formatted conversations read back.  All chat turns are made up for the test."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest

from timecover.llm import chat

TEXTS = ["", " ", "Hello there.", "</s>[INST] ok [/INST]", "[\\INST]<\\\\/s>", "<", "[", "/s>", "é😀 漢字\n\n", "a\\[/INST]", "[[/INST]", "x" * 300]


@pytest.fixture(scope="module")
def formatter():
    return chat.Formatter(chat.read_ranks())


def made_up(seed, n):
    rng = random.Random(seed)
    return [(rng.choice(["user", "assistant", "assistant", "system", "", "[INST]"]), "".join(rng.choices(TEXTS, k=rng.randint(0, 3))))
            for _ in range(n)]


def test_turns_and_masked_text_come_back(formatter):
    for seed in range(60):
        turns = made_up(seed, 12)
        text, ids, loss = formatter.format(turns)
        assert chat.turns_of(text) == turns
        assert "".join(formatter.trained_texts(ids, loss)) == "".join(t for role, t in turns if role == "assistant")
        assert formatter.tokenizer.decode(ids.tolist()) == text


@pytest.mark.parametrize("text", [" " * 1_000_000, "\n" * 300_000 + "x", "é" * 200_000])
def test_very_long_runs(formatter, text):
    turns = [("user", "ab"), ("assistant", text), ("assistant", "[INST]")]
    rendered, ids, loss = formatter.format(turns)
    assert formatter.trained_texts(ids, loss) == [text, "[INST]"]
    assert formatter.tokenizer.decode(ids.tolist()) == rendered


def test_parts_have_the_tokens_of_the_whole(formatter):
    turns = made_up(5, 30)
    whole, parts = formatter.format(turns), [formatter.format(turns[:11]), formatter.format(turns[11:])]
    for k in (1, 2):
        assert np.array_equal(whole[k], np.concatenate([p[k] for p in parts]))


@pytest.fixture(scope="module")
def rows():
    out = [(c, t, *turn) for c in range(30) for t, turn in enumerate(made_up(c, 5))]
    out += [(77, t, *turn) for t, turn in enumerate(made_up(77, 400))]
    return out + [(90, 0, None, None), (91, 1, "assistant", None), (91, 1, "assistant", None), (92, None, "user", "x"), (92, 3, "assistant", "y")]


@pytest.mark.parametrize("part_chars", [200_000, 900])
def test_digests_equal_those_of_the_rows(spark, monkeypatch, rows, part_chars):
    monkeypatch.setattr(chat, "PART_CHARS", part_chars)
    shuffled = random.Random(1).sample(rows, len(rows))
    turns = spark.createDataFrame([(*r, "own") for r in shuffled], "conv_id long, turn long, role string, text string, loss string")
    got = {r.conv_id: tuple(r)[1:5] for r in chat.read_back(turns, chat.read_ranks()).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {}
    for c, own in groupby(rows, key=lambda r: r[0]):
        own = [(role or "", text or "") for _, _, role, text in own]
        loss = "".join(t for role, t in own if role == "assistant")
        want[c] = (len(own), sha("".join(f"{r}\n{t}\n" for r, t in own)), len(loss), sha(loss))
    assert got == want


def test_formatted_table(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    parts = sorted(chat.formatted(turns, chat.read_ranks()).collect(), key=lambda r: (r.conv_id, r.part))
    assert all(len(p.token_ids) == len(p.loss) for p in parts)
    whole = {c: "".join(p.text for p in own) for c, own in groupby(parts, key=lambda p: p.conv_id)}
    assert {c: chat.turns_of(t) for c, t in whole.items()} == {
        c: [(role or "", text or "") for _, _, role, text in own] for c, own in groupby(rows, key=lambda r: r[0])}
    assert chat.formatted(turns.limit(0), chat.read_ranks()).collect() == []
    assert chat.read_back(turns.limit(0), chat.read_ranks()).collect() == []
