"""Source mixing: targets against repeated resharing, and what every mix must keep."""

from __future__ import annotations

import re

import numpy as np
import pytest

from partnerlens.llm import mixing


def plain_targets(sizes: dict, weights=(5, 2, 1), most=3):
    """Share by weight, stop the sources above their limit, share what they leave, until none is above."""
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    stopped: set = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in stopped)
        total = sum(weight[s] for s in names if s not in stopped)
        target = {s: most * sizes[s] if s in stopped else left * weight[s] / total for s in names}
        above = {s for s in names if target[s] > most * sizes[s]}
        if not above:
            return target
        stopped |= above


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 10, "b": 1000, "c": 5, None: 300}, {"é": 7, "z": 900, "Z": 1, "": 0, "b": 40, "c": 2},
    {"only": 50}, {"a": 1, "b": 1, "c": 10_000}])
def test_targets_equal_repeated_resharing(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
    assert found == {s: pytest.approx(t) for s, t in plain_targets(sizes).items()}


@pytest.fixture(scope="module")
def documents(spark):
    """Documents of very uneven length in one large source and several small ones; made up for the test."""
    rng = np.random.default_rng(2)
    lengths = np.minimum(3000, np.exp(rng.normal(3, 1.3, 1500)).astype(int))
    sources = ["big"] * 800 + [f"s{i % 4}" for i in range(600)] + [None] * 100
    rows = [(i, "w \t" * n, s) for i, (n, s) in enumerate(zip(lengths.tolist(), sources))]
    return rows + [(5000, None, "big"), (5001, "", "s1"), (5002, " x y z", "s2")]


def mixed(spark, rows, partitions=4):
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(partitions)
    return mixing.mix_sources(frame).toPandas().sort_values("doc_id").reset_index(drop=True)


def test_mix_meets_its_targets_with_whole_copies(spark, documents):
    found = mixed(spark, documents)
    plain = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, _ in documents}
    assert dict(zip(found["doc_id"], found["size"])) == plain
    assert (found["taken"] == found["copies"] * found["size"]).all() and found["copies"].between(0, 3).all()
    for _, one in found.groupby("source", dropna=False):
        assert one["size"].sum() == one["source_size"].iloc[0]
        copies = one["target"].iloc[0] / one["source_size"].iloc[0]
        assert one["copies"].between(np.floor(copies), np.ceil(copies)).all()
        assert abs(one["taken"].sum() - one["target"].iloc[0]) <= max(5, 0.01 * one["target"].iloc[0])


def test_reruns_agree_however_rows_are_spread(spark, documents, monkeypatch):
    first = mixed(spark, documents)
    monkeypatch.setattr(mixing, "ROWS_PER_RANK_TASK", 100)
    assert first.equals(mixed(spark, documents, partitions=9))


def test_each_document_is_as_likely_as_its_share_asks(spark):
    """400 pairs of a short and a long document, each to be taken half the time."""
    rows = [(i, i, i, i % 2 * 30 + 10, 0.5) for i in range(800)]
    rows = [(i // 2, i, i, s, p) for i, _, _, s, p in rows]
    found = mixing.settle(spark.createDataFrame(rows, "number long, place long, doc_id long, size long, share double"), 800).toPandas()
    assert len(found) == 800
    assert 0.4 < found[found["size"] == 40]["up"].mean() < 0.6
    assert ((found.groupby("number")["up"].sum()) <= 2).all()


def test_odd_tables(spark):
    assert mixed(spark, []).empty
    twice = mixed(spark, [(1, "a b", "x"), (1, "a b", "x"), (None, "c", None), (None, None, None)])
    assert len(twice) == 4 and twice["taken"].sum() >= 2
    assert (mixed(spark, [(1, None, "x"), (2, " ", "y")])["taken"] == 0).all()
