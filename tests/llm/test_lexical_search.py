"""Ranked lexical search against a plain version that scores every document for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

from partnerlens.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain_search(documents, queries, k):
    bags = [(d, Counter(terms(t))) for d, t in documents]
    n_docs = sum(1 for _, b in bags if b)
    n_words = sum(b.total() for _, b in bags)
    frequency = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in queries:
        found = []
        for doc, bag in bags:
            m = 75 + (25 * bag.total() * n_docs) // max(1, n_words)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1)))
                        * ((10 ** 9 * bag[t]) // (1000 * bag[t] + 12 * m)) for t in terms(text))
            if score > 0:
                found.append((-score, doc))
        out += [(item, r, doc, -score) for r, (score, doc) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


def made_up_corpus():
    words = "alpha Beta gamma ÉCOLE 東京 x1 delta, epsilon; zeta eta".split()
    documents = [(i, " ".join(words[(i * j + j) % len(words)] for j in range(i % 13))) for i in range(60)]
    documents += [(100 + i, "alpha beta alpha") for i in range(30)] + [(200, None), (201, ""), (202, "rare " * 3000)]
    queries = [(1, "ALPHA beta beta"), (2, "École 東京"), (3, ""), (4, None), (5, "rare alpha"), (5, "rare alpha"), (6, "unseen")]
    return documents, queries


def frames(spark, documents, queries):
    return (spark.createDataFrame(documents, "doc_id long, text string").repartition(5),
            spark.createDataFrame(queries, "item_id long, text string"))


def rows(found):
    return sorted((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in found.collect())


def test_search_equals_the_plain_version(spark):
    documents, queries = made_up_corpus()
    for k in (5, 20):
        assert rows(lexical_search.search(*frames(spark, documents, queries), k)) == plain_search(documents, queries, k)


def test_blocks_of_queries_change_nothing(spark, monkeypatch):
    documents, queries = made_up_corpus()
    monkeypatch.setattr(lexical_search.query_blocks, "__defaults__", (12,))
    monkeypatch.setattr(lexical_search, "SCORES_AT_ONCE", 10)
    assert rows(lexical_search.search(*frames(spark, documents, queries), 5)) == plain_search(documents, queries, 5)


def test_odd_tables(spark):
    documents, queries = frames(spark, [(None, "alpha"), (7, "alpha"), (7, "alpha")], [(None, "alpha"), (2, "beta")])
    found = lexical_search.search(documents.selectExpr("*", "1 AS m", "2 AS row"), queries, 5)
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in found.orderBy("rank").collect()] == [
        (None, 1, 7), (None, 2, 7), (None, 3, None)]
    assert lexical_search.search(documents.limit(0), queries).count() == 0
    assert lexical_search.search(documents, queries.limit(0)).count() == 0
