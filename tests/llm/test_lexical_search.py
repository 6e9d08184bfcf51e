"""Ranked search against scoring every document, on made-up words."""

import math
import random
import re
from collections import Counter

from salesmart.llm import lexical_search


def terms(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", text)


def ranked(docs, item, k):
    counts = [Counter(terms(text)) for _, text in docs]
    n_docs, total = sum(map(bool, counts)), sum(c.total() for c in counts)
    frequency = Counter(t for c in counts for t in c)
    found = []
    for (doc_id, _), c in zip(docs, counts):
        length = 75 + 25 * c.total() * n_docs // max(total, 1)
        weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1)))
        score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * length)) for t in terms(item) if t in c)
        found.append((-score, doc_id is None, doc_id))
    return [(i, d, -s) for i, (s, _, d) in enumerate(sorted(found, key=lambda x: (x[0], x[1], x[2] or 0))[:k], 1) if s]


def test_search_finds_what_scoring_all_documents_finds(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 100)
    rng = random.Random(3)
    words = [f"w{i}é" if i % 3 else f"W{i}" for i in range(300)]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choice(words[: rng.choice([20, 300])]) for _ in range(n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(1500)]
    docs += [(2000 + i, docs[5][1]) for i in range(60)]  # equal scores
    docs += [(None, docs[5][1]), (7, docs[5][1]), (8, None), (9, ""), (10, " .,"), (11, text(20_000))]
    items = [(1, docs[5][1]), (2, text(30)), (3, "w1 w1 W1 nowhere"), (4, None), (5, "..."), (2, text(5)), (None, "w6")]
    left = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3)
    right = spark.createDataFrame([(*i, 1) for i in items], "item_id int, text string, rank int")
    got = Counter(map(tuple, lexical_search.search(left, right, 20).collect()))
    assert got == Counter((name, *row) for name, item in items for row in ranked(docs, item, 20))
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 300)  # several groups of items
    assert Counter(map(tuple, lexical_search.search(left, right, 20).collect())) == got


def test_search_in_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).collect() == []
    assert lexical_search.search(docs, items.limit(0)).collect() == []
    assert [(r.item_id, r.rank, r.doc_id) for r in lexical_search.search(docs, items).collect()] == [(1, 1, 1)]
