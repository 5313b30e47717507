"""Source divergence against a plain version with Python's unbounded integers."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from partnerlens.llm import divergence

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(rows, least_docs=3, top_terms=200):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = set()
    for (lang, source), mine in counts.items():
        kept = [w for w, n in docs[lang].items() if n >= least_docs]

        def shares(count):
            total = sum(count[w] for w in kept) + len(kept)
            return {w: 1 + 10 ** 9 * (count[w] + 1) // total for w in kept}

        p, whole = shares(mine), Counter()
        for (other_lang, other), count in counts.items():
            if other_lang == lang:
                whole.update(count)
        found = {"pair": [], "term": []}
        for (other_lang, other), count in counts.items():
            if other_lang == lang and other != source:
                q = shares(count)
                found["pair"].append((-sum((p[w] - q[w]) ** 2 // q[w] for w in kept), other.encode()))
        q = shares(whole)
        found["term"] = [(-((p[w] - q[w]) ** 2 // q[w]), w.encode()) for w in kept if mine[w] and p[w] > q[w]]
        for part, values in found.items():
            for rank, (value, item) in enumerate(sorted(values)[:top_terms if part == "term" else None], 1):
                out.add((lang, source, part, item.decode(), -value, rank))
    return out


def made_up_rows():
    rng = np.random.default_rng(5)
    words = np.array("the The cat café internationally internationals 東京 dog2fox a bee zebra once".split())
    rows = [(" ".join(rng.choice(words, rng.integers(0, 30))), str(rng.choice(["en", "fr"])), str(rng.choice(list("abcd"))))
            for _ in range(150)]
    return rows + [("unique words here", "en", "a"), (None, "xx", None), (None, None, "s"), ("x", None, None)] + [("copy cat", "en", "z")] * 40


def audit(spark, rows, *args):
    frame = spark.createDataFrame(rows, "text string, lang string, source string").repartition(6)
    return divergence.audit_sources(frame, *args)


def test_audit_equals_the_plain_version(spark):
    rows = made_up_rows()
    assert {tuple(r) for r in audit(spark, rows).select("lang", "source", "part", "item", "value", "rank").collect()} == plain_audit(rows)


def test_small_memory_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(divergence, "COUNTS_AT_ONCE", 5)
    rows = made_up_rows()
    got = audit(spark, rows, 10, 3).select("lang", "source", "part", "item", "value", "rank").collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_audit(rows, 10, 3)


def test_rare_prefixes_are_dropped_before_words_are_counted(spark):
    frame = spark.createDataFrame([("rarely common",), ("common",), ("common",)], "text string").selectExpr(
        "'en' AS lang", "'s' AS source", "CAST(text AS binary) AS text")
    bits = divergence.surviving(divergence.prefix_counts(frame, 3, 0, None), 3)
    assert [r["prefix"] for r in divergence.prefix_counts(frame.coalesce(1), 8, 3, bits).collect()] == [b"common"]


def test_shares_are_exact_for_huge_counts():
    count, total = np.array([0, 7, 9 * 10 ** 12]), np.array([9 * 10 ** 12 + 5])
    assert list(divergence.share(count, total)) == [1 + 10 ** 9 * (int(c) + 1) // int(total[0]) for c in count]


def test_empty_table(spark):
    assert audit(spark, []).count() == 0
