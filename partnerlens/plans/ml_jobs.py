"""Model jobs: segment classifier, validation, action list and model selection.

Predictions, the validation report and each step of model selection are published once per set of raw inputs and
parameters, and read back by every job that needs them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlens import config as C
from partnerlens.operators import features as feat
from partnerlens.operators import ml, selection
from partnerlens.operators import reviews as rv
from partnerlens.operators import segment_model as sm
from partnerlens.operators.ranking import global_rank
from partnerlens.plans import stages
from partnerlens.session import cut_lineage, new_run_dir
from partnerlens.sources import sinks
from partnerlens.sources.tables import read_table

ROUNDS = 100
FINAL_ROUNDS = 150
FEATURES = [*C.CLASSIFIER_FEATURES, *C.INTENT_FLAGS]
VALIDATION = "fold int, held_out bigint, accuracy double, macro_f1 double, majority_accuracy double"

#: Columns of the scored portfolio that stage five drops: free text, and figures that give the label away.
DROPPED = ("name", "primary_cuisine", "secondary_cuisines", "primary_dining_style", "secondary_dining_styles",
           "facilities", "primary_place", "places", "hashtags", "restaurant_name_en", "restaurant_name_th",
           "extracted_location", "total_revenue", "total_bookings", "total_guests", "total_no_shows",
           "total_temporary_bookings", "avg_revenue_per_booking", "no_show_rate", "internal_score", "validation_status",
           "velocity_ratio", "reviews_yoy_30d")


def _once(spark: SparkSession, base: str, name: str, build, *params) -> DataFrame:
    return stages.published(spark, base, name, build, stages.MODEL_INPUTS, *params)


def model_rows(spark: SparkSession, base: str) -> DataFrame:
    """Master rows with map signals, scores, codes, rule label and review intent flags."""
    def build() -> DataFrame:
        scored = stages.scored_portfolio(spark, base)
        intents = rv.review_intents(scored.select("restaurant_id"), read_table(spark, base, "reviews"))
        return scored.join(intents, "restaurant_id", "left")

    return _once(spark, base, "model_rows", build)


# ---- classifier --------------------------------------------------------------------------------------------

def assign_folds(spark: SparkSession, base: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Class-balanced folds of the labelled master rows."""
    labels = stages.scored_portfolio(spark, base).select("restaurant_id", "target_label")
    return ml.assign_folds(labels, k, seed, stratify="target_label").select("restaurant_id", "target_label", "fold")


def oof_expected_kpi(spark: SparkSession, base: str, rounds: int = ROUNDS) -> DataFrame:
    """Out-of-fold expected internal score per restaurant (each row predicted by a model not trained on it)."""
    training = sm.training_table(model_rows(spark, base), FEATURES)
    return sm.expected_kpi(training, training.fit(sm.regressors(FEATURES, rounds)), 0)


def _segment_models(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Predictions and validation report of the segment classifier, fitted together."""
    fitted: list = []

    def classified() -> tuple[DataFrame, list[tuple]]:
        if not fitted:
            fitted.append(sm.classify(model_rows(spark, base), FEATURES, FINAL_ROUNDS, ROUNDS, ROUNDS))
        return fitted[0]

    params = (FINAL_ROUNDS, ROUNDS)
    predictions = _once(spark, base, "segment_predictions", lambda: classified()[0], *params)
    report = _once(spark, base, "classifier_validation",
                   lambda: spark.createDataFrame(classified()[1], VALIDATION).coalesce(1), *params)
    return predictions, report


def cross_validate(spark: SparkSession, base: str) -> DataFrame:
    """Per-fold and mean held-out accuracy and macro F1 of the classifier, beside the majority baseline."""
    return _segment_models(spark, base)[1].orderBy("fold")


def classify_segments(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Stage six: fit on all restaurants, score them, publish predictions and the validation report."""
    predictions, report = _segment_models(spark, base)
    root = out_root or new_run_dir(spark, "published")
    sinks.publish_table(report, root, "classifier_validation")
    return spark.read.parquet(sinks.publish_table(predictions, root, "segment_predictions"))


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means."""
    idx = _segment_models(spark, base)[0].select(ml.label_index("target_label").alias("label"),
                                                 ml.label_index("ML_Predicted_Segment").cast("int").alias("__pred"))
    m = ml.metrics_from_confusion(ml.confusion(idx))
    total = m["total"]
    rows = [(C.SEGMENTS[k], p, r, f, int(s)) for k, p, r, f, s, _ in m["per_class"]]
    rows.append(("accuracy", m["accuracy"], m["accuracy"], m["accuracy"], total))
    per = m["per_class"]
    rows.append(("macro avg", *[float(np.mean([x[j] for x in per])) for j in (1, 2, 3)], total))
    w = [x[4] for x in per]
    wsum = sum(w) or 1
    rows.append(("weighted avg", *[sum(x[j] * x[4] for x in per) / wsum for j in (1, 2, 3)], total))
    return spark.createDataFrame(rows, "class string, precision double, recall double, f1 double, support bigint")


def ranked_predictions(predictions: DataFrame, context: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All predictions with their overall rank, and the ranked action list of Rising and Hidden Gem restaurants."""
    metrics = ["booking_conversion_rate", "web_views", "gmaps_rating", "gmaps_reviews", "weighted_rating_score",
               "region_encoded", "cuisine_encoded"]
    full = predictions.join(context.select("restaurant_id", *metrics), "restaurant_id", "left")
    order = [("ml_priority_score", True), ("restaurant_id", False)]
    actionable = full.where(F.col("ML_Predicted_Segment").isin(*C.ACTIONABLE_SEGMENTS))
    columns = ["restaurant_id", "target_label", "ML_Predicted_Segment", "prob_declining", "prob_stable", "prob_rising",
               "prob_hidden_gem", "ml_priority_score", "expected_kpi", "residual_kpi", "momentum_score",
               "external_quality_score", *metrics]
    return (global_rank(full, order, "overall_rank").select("overall_rank", *columns),
            global_rank(actionable, order, "priority_rank").select("priority_rank", *columns))


def retention_action_list(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Stage eight: predicted Rising and Hidden Gem restaurants ranked by ML priority score."""
    everyone, actions = ranked_predictions(_segment_models(spark, base)[0], model_rows(spark, base))
    root = out_root or new_run_dir(spark, "published")
    sinks.publish_table(everyone, root, "dashboard_predictions")
    return spark.read.parquet(sinks.publish_table(actions, root, "retention_action_list"))


# ---- model selection -----------------------------------------------------------------------------------------

def prune_correlated(spark: SparkSession, base: str) -> DataFrame:
    """First pass: drop a feature that ranks restaurants almost like an earlier one."""
    rows = stages.scored_portfolio(spark, base)
    return _once(spark, base, "prune_correlated", lambda: selection.prune_correlated(rows).coalesce(1)).orderBy("position")


def prune_by_gain(spark: SparkSession, base: str) -> DataFrame:
    """Second pass: drop features that hardly help a small boosted model."""
    def build() -> DataFrame:
        features = selection.kept(prune_correlated(spark, base)) + list(C.CATEGORICAL_FEATURES)
        return selection.prune_by_gain(model_rows(spark, base), features).coalesce(1)

    return _once(spark, base, "prune_by_gain", build)


def prune_by_permutation(spark: SparkSession, base: str) -> DataFrame:
    """Third pass: drop features that a forest does not miss when they are shuffled."""
    def build() -> DataFrame:
        return selection.prune_by_permutation(model_rows(spark, base), selection.kept(prune_by_gain(spark, base))).coalesce(1)

    return _once(spark, base, "prune_by_permutation", build)


def compare_models(spark: SparkSession, base: str) -> DataFrame:
    """Held-out macro F1 of a forest and three boosted-tree variants on the features that survived pruning."""
    features = selection.kept(prune_by_permutation(spark, base))
    return _once(spark, base, "learner_comparison",
                 lambda: selection.compare_models(model_rows(spark, base), features, ROUNDS).coalesce(1), ROUNDS)


def tune_model(spark: SparkSession, base: str) -> DataFrame:
    """Grid search of two boosted learners over rate, depth and column fraction."""
    features = selection.kept(prune_by_permutation(spark, base))
    return _once(spark, base, "tuning_grid",
                 lambda: selection.tune_model(model_rows(spark, base), features, ROUNDS).coalesce(1), ROUNDS)


def soft_vote(spark: SparkSession, base: str) -> DataFrame:
    """Class probabilities averaged over the two tuned learners, refitted on all restaurants."""
    features = selection.kept(prune_by_permutation(spark, base))
    return _once(spark, base, "soft_vote_predictions", lambda: selection.soft_vote(
        model_rows(spark, base), features, tune_model(spark, base), ROUNDS), ROUNDS)


def select_and_tune_models(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Stage seven: prune three ways, compare learners, tune two, soft-vote; published on its own."""
    root = out_root or new_run_dir(spark, "published")
    sinks.publish_table(compare_models(spark, base), root, "learner_comparison")
    sinks.publish_table(tune_model(spark, base), root, "tuning_grid")
    return spark.read.parquet(sinks.publish_table(soft_vote(spark, base), root, "soft_vote_predictions"))


# ---- features --------------------------------------------------------------------------------------------------

def ml_features(scored: DataFrame, reviews: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Codes, ratios, review intents and velocity, opportunity gaps, rule labels and out-of-fold expected performance of
    the scored portfolio, less text and leaking columns."""
    rows = stages.label_rows(cut_lineage(scored))
    ids = rows.select("restaurant_id")
    rows = cut_lineage(feat.opportunity_gap(rows.join(rv.review_intents(ids, reviews), "restaurant_id", "left")
                                            .join(rv.review_velocity(ids, reviews), "restaurant_id", "left")))
    training = sm.training_table(rows, FEATURES)
    expected = sm.expected_kpi(training, training.fit(sm.regressors(FEATURES, rounds)), 0)
    return rows.join(expected.select("restaurant_id", "expected_kpi", "residual_kpi"), "restaurant_id").drop(*DROPPED)


def build_ml_features(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Stage five over the scored portfolio with review sentiment, published."""
    reviews = read_table(spark, base, "reviews")
    sentiment = rv.sentiment_summary(rv.score_reviews(reviews, read_table(spark, base, "lexicon")))
    rows = ml_features(stages.score_rows(stages.master_table(spark, base), read_table(spark, base, "map_ratings"), sentiment), reviews)
    return spark.read.parquet(sinks.publish_table(rows, out_root or new_run_dir(spark, "published"), "ml_features"))
