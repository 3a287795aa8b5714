"""Ranked search against scores computed document by document."""

import math
import re
from collections import Counter

from landfall.llm import lexical_search
from landfall.llm.lexical_search import benchmark_search_job, best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def ranking(documents, items, best=10):
    counted = [(i, Counter(terms(t))) for i, t in documents if terms(t)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    held = Counter(w for _, c in counted for w in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 10 + 90 * sum(c.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                for w in set(terms(text)) if c[w]
            )
            scores.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:best], 1)]
    return sorted(found)


def search(spark, documents, items, best=10):
    docs = spark.createDataFrame(documents, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    return sorted(map(tuple, best_documents(docs, asked, best).collect()))


def test_equals_brute_force_on_given_tables(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    documents, items = (
        [tuple(r) for r in spark.read.parquet(f"{path}/{t}.parquet").select(k, "text").collect()]
        for t, k in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    assert sorted(map(tuple, benchmark_search_job(spark, path).collect())) == ranking(documents, items)


def test_many_small_blocks_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_PAIRS", 60)
    # made-up texts: a word in all of them, some in a few, ties, and very different lengths
    documents = [(i, " ".join(["all"] * (1 + i % 4) + [f"w{i % k}" for k in (2, 3, 7, 31)] * (1 + 40 * (i % 11 == 0)))) for i in range(200)]
    items = [(1, "all"), (2, "W1 w2 w5 w30"), (3, "all w0 w6 unknown"), (4, "w29 w29 all w1")]
    assert search(spark, documents, items, best=3) == ranking(documents, items, best=3)


def test_odd_rows(spark):
    documents = [(1, None), (2, ""), (3, "?!"), (4, "Ünï x1 " * 20_000), (5, "x1"), (6, "X1"), (7, "y")]
    items = [(1, "x1, ünï"), (2, None), (3, ""), (4, "nowhere")]
    assert search(spark, documents, items) == ranking(documents, items)
    assert search(spark, [], items) == [] and search(spark, documents, []) == []
    # repeated documents are ranked one by one
    assert [r[2] for r in search(spark, [(5, "x1"), (5, "x1"), (6, "y")], [(1, "x1")])] == [5, 5]
