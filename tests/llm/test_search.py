"""Ranked search against a plain-Python ranking, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from zonal.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
QUERIES = [(1, "Apple pear, apple"), (2, "fig ÄPFEL é"), (3, None), (4, "?!"), (None, "kiwi unknown"), (1, "Apple pear, apple")]


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking(docs, limit):
    """Every query's best documents, each scored on its own."""
    bags = [(doc_id, Counter(words(text))) for doc_id, text in docs if words(text)]
    n_docs, total = len(bags), sum(sum(bag.values()) for _, bag in bags)
    rows = []
    for item_id, query in QUERIES:
        scores = []
        for doc_id, bag in bags:
            m = 75 + 25 * sum(bag.values()) * n_docs // total
            score = 0
            for w in words(query):
                df = sum(w in other for _, other in bags)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * (10**9 * bag[w] // (1000 * bag[w] + 12 * m))
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item_id, i, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scores)[:limit], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("query_bytes, limit", [(1 << 24, 5), (16, 20)])
def test_search_equals_scoring_every_document(spark, monkeypatch, query_bytes, limit):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(lexical_search, "SCORES_PER_STEP", 30)
    rnd = random.Random(3)
    kinds = ["apple", "Pear", "fig", "äpfel", "Äpfel", "é", "kiwi", "plum", "x-y", "\n"]
    texts = [" ".join(rnd.choices(kinds, k=rnd.randrange(1, 12))) for _ in range(120)]
    texts += ["apple plum"] * 40 + [None, "", "...", "pear " * 50_000]
    docs = list(enumerate(texts, -3))
    rnd.shuffle(docs)
    table = spark.createDataFrame([(*row, "own", 7) for row in docs], "doc_id long, text string, bag string, score int")
    queries = spark.createDataFrame(QUERIES, "item_id int, text string")
    found = lexical_search.search(table.repartition(5), queries, limit)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == ranking(docs, limit)


def test_search_of_nothing(spark):
    queries = spark.createDataFrame(QUERIES, "item_id int, text string")
    docs = spark.createDataFrame([(1, None), (2, "?")], "doc_id long, text string")
    assert lexical_search.search(docs, queries).count() == 0
    assert lexical_search.search(docs.limit(0), queries).count() == 0
    assert lexical_search.search(queries.toDF("doc_id", "text"), queries.limit(0)).count() == 0
