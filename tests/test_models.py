"""Segment models with small round counts: folds, leakage, caps, probabilities, equal trees however they are grown."""

from __future__ import annotations

import itertools
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from partnerlens import config as C
from partnerlens.operators import ml
from partnerlens.operators import segment_model as sm
from partnerlens.operators.ranking import global_rank
from partnerlens.plans import ml_jobs

FEATURES = ["a", "b", "c", "code"]


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return ml_jobs.model_rows(spark, sf001)


def trees_of(fitted, model):
    return [tuple(r) for r in fitted.trees.where(F.col("model") == model).drop("model").orderBy("round").collect()]


def test_stratified_folds_are_balanced_and_repeatable(rows):
    a = ml.assign_folds(rows.select("restaurant_id", "target_label"), 5, 42, stratify="target_label").toPandas()
    b = ml.assign_folds(rows.select("restaurant_id", "target_label").repartition(7), 5, 42,
                        stratify="target_label").toPandas()
    sizes = a.groupby(["target_label", "fold"]).size().unstack(fill_value=0)
    assert ((sizes.max(axis=1) - sizes.min(axis=1)) <= 1).all()
    merged = a.merge(b, on="restaurant_id")
    assert (merged["fold_x"] == merged["fold_y"]).all()


def test_caps_come_from_training_rows_only(spark):
    df = spark.createDataFrame([(float(i), i % 2) for i in range(100)], "web_views double, fold int")
    caps = ml.fold_caps(df, ["web_views"], [0, 1])
    assert np.isclose(caps[1]["web_views"], np.quantile(range(0, 100, 2), 0.95))
    assert np.isclose(caps[None]["web_views"], np.quantile(range(100), 0.95))


def test_prediction_table_and_validation_report(rows):
    table, report = sm.classify(rows, ml_jobs.FEATURES, rounds=4, validation_rounds=2, kpi_rounds=2)
    got = table.join(rows.select("restaurant_id", "internal_score"), "restaurant_id").toPandas()
    assert got["restaurant_id"].is_unique and len(got) == rows.count()
    shares = got[["prob_declining", "prob_stable", "prob_rising", "prob_hidden_gem"]].to_numpy()
    assert np.allclose(shares.sum(axis=1), 1, atol=1e-9)
    assert [C.SEGMENTS[k] for k in shares.argmax(axis=1)] == list(got["ML_Predicted_Segment"])
    assert np.allclose(got["ml_priority_score"], 60 * shares[:, 2] + 40 * shares[:, 3])
    assert np.allclose(got["expected_kpi"] + got["residual_kpi"], got["internal_score"])
    assert [r[0] for r in report] == [0, 1, 2, 3, 4, 5] and report[0][1] == len(got)
    assert np.allclose(report[0][2:], np.mean([r[2:] for r in report[1:]], axis=0))


def test_validation_report_names_the_training_majority():
    folds = [{(1, 1): 6, (0, 1): 4}, {(0, 0): 9}, {(1, 0): 2, (0, 0): 1}]
    report = sm.validation_report(folds)
    assert [round(r[4], 6) for r in report[1:]] == [0.4, 0.0, round(1 / 3, 6)]


def test_action_list_holds_actionable_segments_in_order(spark, rows):
    some = rows.limit(6).select("restaurant_id").toPandas()["restaurant_id"].tolist()
    segments = ["Rising", "Stable", "Hidden Gem", "Rising", "Declining", "Rising"]
    scores = [20.0, 10.0, 50.0, 20.0, 0.0, 60.0]
    made = spark.createDataFrame([(i, "Stable", s, 0.0, 0.0, 0.0, 0.0, p, 0.0, 0.0, 0.0, 0.0) for i, s, p in zip(
        some, segments, scores)], "restaurant_id long, target_label string, ML_Predicted_Segment string, prob_declining double,"
        " prob_stable double, prob_rising double, prob_hidden_gem double, ml_priority_score double, expected_kpi double,"
        " residual_kpi double, momentum_score double, external_quality_score double")
    everyone, actions = ml_jobs.ranked_predictions(made, rows)
    tied = sorted([some[0], some[3]])
    assert [r["restaurant_id"] for r in actions.orderBy("priority_rank").collect()] == [some[5], some[2], *tied]
    assert sorted(r["overall_rank"] for r in everyone.collect()) == [1, 2, 3, 4, 5, 6]


# ---- model selection -----------------------------------------------------------------------------------------
