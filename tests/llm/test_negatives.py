"""Hard negatives against a plain search through all rows, on made-up vectors with ties."""

import math
import random

import pytest
from pyspark.sql import functions as F

from timecover.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score double, block string"


def expected(rows):
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
             if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    for anchor, vector, label in whole:
        if anchor % 10:
            continue
        ranked = sorted((-score(vector, v), i, other) for i, v, other in whole if i != anchor)
        for low, positive, _ in [r for r in ranked if r[2] == label][:5]:
            window = [r for r in ranked if r[2] != label and 80 * -low <= 100 * -r[0] <= 100 * -low][:5]
            for rank, (below, negative, _) in enumerate(window, 1):
                yield anchor, positive, rank, negative, -low, -below


def made_up(seed, n, values, labels, width=6):
    rng = random.Random(seed)
    rows = [(i, [rng.choice(values) for _ in range(width)], rng.randrange(labels)) for i in range(n)]
    rows[3] = (3, None, 1)
    rows[4] = (4, [1.0, None, 1.0], 1)
    rows[5] = (5, [1.0, math.inf], 1)
    rows[6] = (6, [1.0, math.nan], 1)
    rows[7] = (7, rows[8][1], None)
    rows[9] = (9, [0.5], 0)
    return rows


@pytest.mark.parametrize("values,labels,block", [([-1.0, 0.0, 0.25, 0.5, 1.0], 3, 16384), ([0.5, 0.49, 0.51], 2, 50),
                                                ([-0.125, 0.125], 40, 90), ([900.0, 1000.0, 1100.5], 3, 16384)])
def test_negatives_equal_a_search_through_all_rows(spark, monkeypatch, values, labels, block):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    rows = made_up(len(values), 220, values, labels)
    data = spark.createDataFrame([(*r, 0.5, "own") for r in rows], SCHEMA)
    got = negatives.hard_negatives(data, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(expected(rows))


def test_no_rows_and_no_anchors(spark):
    data = spark.createDataFrame([(1, [1.0], 0, 0.5, "own")], SCHEMA)
    assert negatives.hard_negatives(data, F.col("vec_id") % 10 == 0).collect() == []
    assert negatives.hard_negatives(data.limit(0), F.col("vec_id") % 10 == 0).collect() == []
