"""Frequent sets and rules equal a brute-force level-wise count."""

import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from salesmart.operators import baskets
from salesmart.plans import jobs
from tests.helpers import data_dir


def apriori(transactions, min_count):
    """All item sets in at least ``min_count`` transactions, by levels."""
    found = {}
    level = {}
    for t in transactions:
        for i in t:
            level[(i,)] = level.get((i,), 0) + 1
    level = {k: v for k, v in level.items() if v >= min_count}
    size = 1
    while level:
        found.update(level)
        size += 1
        items = sorted({i for k in level for i in k})
        candidates = {}
        for t in transactions:
            present = sorted(set(t) & set(items))
            for combo in combinations(present, size):
                if all(sub in level for sub in combinations(combo, size - 1)):
                    candidates[combo] = candidates.get(combo, 0) + 1
        level = {k: v for k, v in candidates.items() if v >= min_count}
    return found


@pytest.fixture(scope="module")
def silver(spark):
    # At sf0.001 a 0.5% support is three baskets, and repeated baskets make
    # the number of frequent subsets explode; sf0.01 keeps the count meaningful.
    return jobs.layers(spark, data_dir("sf0.01")).silver


@pytest.fixture(scope="module")
def truth(silver):
    rows = baskets.baskets(silver).collect()
    transactions = [tuple(r["items"]) for r in rows]
    n = len(transactions)
    min_count = math.ceil(0.005 * n - 1e-9)
    return transactions, n, apriori(transactions, min_count)


def test_frequent_sets_equal_brute_force(silver, truth):
    _, n, expected = truth
    got = {tuple(r["items"]): (r["size"], r["freq"], r["support"]) for r in baskets.frequent_product_sets(silver).collect()}
    assert got == {k: (len(k), v, v / n) for k, v in expected.items()}


def test_association_rules_equal_brute_force(silver, truth):
    _, n, sets = truth
    expected = {}
    for s, freq in sets.items():
        if len(s) < 2:
            continue
        for c in s:
            ante = tuple(x for x in s if x != c)
            conf = freq / sets[ante]
            if conf >= 0.2:
                expected[(ante, c)] = (conf, conf / (sets[(c,)] / n), freq / n)
    got = {
        (tuple(r["antecedent"]), r["consequent"]): (r["confidence"], r["lift"], r["support"])
        for r in baskets.association_rules(silver).collect()
    }
    assert got.keys() == expected.keys()
    for k, (conf, lift, sup) in expected.items():
        assert got[k][0] == pytest.approx(conf, rel=1e-12)
        assert got[k][1] == pytest.approx(lift, rel=1e-12)
        assert got[k][2] == pytest.approx(sup, rel=1e-12)


def test_min_count_is_exact():
    assert baskets.min_count(0.005, 1000) == 5
    assert baskets.min_count(0.005, 1001) == 6
    assert baskets.min_count(0.001, 30, floor=2) == 2
    assert baskets.min_count(0.1, 30) == 3


def test_pair_affinity_reads_lines_once_and_counts_invoices_without_codes(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(invoice):
        read.add(1)
        return invoice

    rows = [("1", "A"), ("1", "B"), ("2", "A"), ("2", "B"), ("3", None), ("4", "A")]
    lines = spark.createDataFrame(rows, "InvoiceNo string, StockCode string").withColumn("ProductCategory", F.lit("Product"))
    silver = lines.withColumn("InvoiceNo", F.udf(seen, "string")("InvoiceNo"))
    assert [tuple(r)[:4] for r in baskets.product_pair_affinity(silver).collect()] == [("A", "B", 2, 0.5)]
    assert read.value == len(rows)
