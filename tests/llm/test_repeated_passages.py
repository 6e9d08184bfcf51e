"""Repeated passages against a search through all strings, on made-up texts."""

import random
from collections import Counter

import pytest

from salesmart.llm import repeated_passages


def cut(docs, size=50):
    first = {}
    for doc_id, text in docs:
        key = (doc_id is None, doc_id or 0)
        for i in range(len(text) - size + 1):
            first[text[i : i + size]] = min(key, first.get(text[i : i + size], key))
    for doc_id, text in docs:
        gone = [False] * len(text)
        for i in range(len(text) - size + 1):
            if first[text[i : i + size]] < (doc_id is None, doc_id or 0):
                gone[i : i + size] = [True] * size
        spans = sum(a and not b for a, b in zip(gone, [False, *gone]))
        yield doc_id, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)


@pytest.mark.parametrize("crowd", [5000, 4])
def test_passages_of_earlier_documents_are_cut(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 20_000)
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abcdefg éß\n") for _ in range(n))
    line, passages = text(70), [text(n) for n in (49, 50, 51, 120, 400)]
    docs = [(i, text(rng.randint(0, 90)) + line + text(rng.randint(0, 90))) for i in range(150)]
    docs += [(200 + i, text(30) + rng.choice(passages) + text(9) + rng.choice(passages)[: rng.randint(40, 400)]) for i in range(150)]
    docs += [(500 - i, docs[200][1]) for i in range(40)] + [(7, docs[3][1]), (None, docs[3][1]), (None, docs[3][1] + "x")]
    docs += [(600, None), (601, ""), (602, "a" * 500), (603, "a" * 60 + "b"), (604, "ab" * 300_000 + line), (605, "é" * 24), (606, "é" * 25)]
    left = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, block int").repartition(3)
    got = Counter(map(tuple, repeated_passages.remove_repeated_passages(left).collect()))
    assert got == Counter(cut([(i, (t or "").encode()) for i, t in docs]))


def test_no_documents(spark):
    assert repeated_passages.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
