import random

import pytest


@pytest.fixture(scope="session")
def rows():
    """Made-up texts: ordinary ones, copies, shared passages, and odd cases (null, empty, very long, repeated rows)."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefgéñ") for _ in range(rng.randrange(1, 8))) for _ in range(300)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared = text(60)
    out = [(k, text(rng.randrange(1, 120))) for k in range(40)]
    out += [(k, f"{text(15)}\n{shared} {text(15)}") for k in range(40, 50)]
    out += [(k, out[3][1]) for k in range(50, 55)]
    out += [(55, None), (56, ""), (57, " \n\t "), (58, "x"), (59, "ab " * 4000), (60, "é" * 5000), (61, text(6000)),
            (None, text(30)), (7, out[7][1]), (8, text(40))]
    return out


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows as documents, with columns whose names are also those of results."""
    table = [(i, t, "xx", 1.5, "own") for i, t in rows]
    return spark.createDataFrame(table, "doc_id long, text string, lang string, score double, fingerprint string")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
