"""The segment classifier and what is validated with it: class probabilities, held-out quality, expected performance.

All models of a job, its folds included, are grown together over one table of binned features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlens import config as C
from partnerlens.operators import boosting, ml

FOLDS = 5
CLASSIFIER = boosting.Boosting(features=(), rounds=150)
REGRESSOR = boosting.Boosting(features=(), rounds=100, learning_rate=0.1, column_fraction=1.0, target="internal_score",
                              classes=0)


@dataclass
class Training:
    """Binned rows with a class-balanced ``fold``, a plain ``oof_fold``, and the caps of heavy-tailed features."""

    table: DataFrame
    codes: frozenset[str]
    caps: dict[int | None, tuple[tuple[str, int], ...]]

    def folds_of(self, model: boosting.Boosting) -> list[boosting.Boosting]:
        """The model once per fold, each leaving that fold out and capping at its own training rows."""
        return [replace(model, leave_out=("fold", f), caps=self.caps_for(model, f)) for f in range(FOLDS)]

    def caps_for(self, model: boosting.Boosting, fold: int | None = None) -> tuple[tuple[str, int], ...]:
        return tuple(c for c in self.caps[fold] if c[0] in model.features)

    def fit(self, models: Sequence[boosting.Boosting]) -> boosting.Fitted:
        return boosting.fit(self.table, list(models), self.codes)


def training_table(rows: DataFrame, features: Sequence[str], seed: int = 42) -> Training:
    """Training rows of restaurants with ``target_label`` and ``internal_score``."""
    codes = [f for f in features if f in C.CATEGORICAL_FEATURES]
    labelled = rows.withColumn("label", ml.label_index("target_label"))
    folded = ml.assign_folds(ml.assign_folds(labelled, FOLDS, seed, stratify="target_label"), FOLDS, seed,
                             fold_col="oof_fold")
    binning = boosting.fit_bins(rows, features, codes)
    keep = ["restaurant_id", "label", "internal_score", "fold", "oof_fold"]
    capped = [c for c in C.WINSOR_COLUMNS if c in features]
    raw = [F.col(c).alias(f"raw_{c}") for c in capped]
    table = boosting.binned_table(folded.select("*", *raw), binning, features,
                                  keep + [f"raw_{c}" for c in capped], "restaurant_id")
    limits = ml.fold_caps(table, [f"raw_{c}" for c in capped], range(FOLDS)) if capped else {}
    caps = {fold: tuple((c, binning.bin_of(c, found[f"raw_{c}"])) for c in capped if found[f"raw_{c}"] is not None)
            for fold, found in limits.items()}
    return Training(table, binning.codes, caps or {fold: () for fold in (None, *range(FOLDS))})


def predicted(scores: str = "scores") -> F.Column:
    """The most probable class, ties to the lower index."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def held_out_confusions(scored: DataFrame) -> dict[int, dict[tuple[int, int], int]]:
    """Label against prediction per model: a few cells each."""
    cells = scored.groupBy("model", F.col("label").cast("int").alias("l"), predicted().alias("p")).count().collect()
    found: dict[int, dict[tuple[int, int], int]] = {}
    for r in cells:
        found.setdefault(r["model"], {})[r["l"], r["p"]] = r["count"]
    return found


def cross_validated_f1(training: Training, models: Sequence[boosting.Boosting]) -> list[float]:
    """Mean held-out macro F1 of each model over the same folds."""
    fitted = training.fit([m for model in models for m in training.folds_of(model)])
    cells = held_out_confusions(fitted.score(training.table, ["restaurant_id", "label"]))
    scores = [ml.metrics_from_confusion(cells.get(i, {}))["macro_f1"] for i in range(len(models) * FOLDS)]
    return [float(np.mean(scores[i:i + FOLDS])) for i in range(0, len(scores), FOLDS)]


def validation_report(confusions: list[dict[tuple[int, int], int]]) -> list[tuple]:
    """Per fold 1, 2, ...: held-out rows, accuracy, macro F1 and the accuracy of always naming the most common training
    label; row 0 holds the means."""
    support = [{k: sum(n for (label, _), n in cm.items() if label == k) for k in range(len(C.SEGMENTS))} for cm in confusions]
    rows = []
    for f, cm in enumerate(confusions):
        training = {k: sum(s[k] for i, s in enumerate(support) if i != f) for k in support[f]}
        common = max(training, key=lambda k: (training[k], -k))
        m = ml.metrics_from_confusion(cm)
        rows.append((f + 1, m["total"], m["accuracy"], m["macro_f1"], support[f][common] / max(1, m["total"])))
    means = [float(np.mean([r[i] for r in rows])) for i in (2, 3, 4)]
    return [(0, sum(r[1] for r in rows), *means), *rows]


def expected_kpi(training: Training, fitted: boosting.Fitted, first: int) -> DataFrame:
    """Expected internal score of each restaurant from the regressor (models ``first`` on) that never saw it."""
    scored = fitted.score(training.table, ["restaurant_id", "oof_fold", "internal_score"], range(first, first + FOLDS))
    expected = F.col("scores")[0]
    return scored.select("restaurant_id", F.col("oof_fold").alias("fold"), "internal_score", expected.alias("expected_kpi"),
                         (F.col("internal_score") - expected).alias("residual_kpi"))


def regressors(features: Sequence[str], rounds: int) -> list[boosting.Boosting]:
    return [replace(REGRESSOR, features=tuple(features), rounds=rounds, leave_out=("oof_fold", f)) for f in range(FOLDS)]


def classify(rows: DataFrame, features: Sequence[str], rounds: int = 150, validation_rounds: int = 100,
             kpi_rounds: int = 100) -> tuple[DataFrame, list[tuple]]:
    """The 12-column prediction table and the validation report, all from one joint fit.

    Rows that already carry ``expected_kpi`` and ``residual_kpi`` keep them.
    """
    training = training_table(rows, features)
    model = replace(CLASSIFIER, features=tuple(features), rounds=rounds)
    models = [replace(model, caps=training.caps_for(model)), *training.folds_of(replace(model, rounds=validation_rounds))]
    known = {"expected_kpi", "residual_kpi"} <= set(rows.columns)
    fitted = training.fit(models + ([] if known else regressors(features, kpi_rounds)))
    confusions = held_out_confusions(fitted.score(training.table, ["restaurant_id", "label"], range(1, 1 + FOLDS)))
    scored = fitted.score(training.table, ["restaurant_id"], [0]).drop("model")
    kpis = rows if known else expected_kpi(training, fitted, 1 + FOLDS)
    shares = F.col("scores")
    table = (rows.select("restaurant_id", "target_label", "momentum_score", "external_quality_score")
             .join(scored, "restaurant_id")
             .join(kpis.select("restaurant_id", "expected_kpi", "residual_kpi"), "restaurant_id"))
    return table.select(
        "restaurant_id", "target_label", ml.class_name(predicted()).alias("ML_Predicted_Segment"),
        shares[0].alias("prob_declining"), shares[1].alias("prob_stable"), shares[2].alias("prob_rising"),
        shares[3].alias("prob_hidden_gem"),
        ((F.lit(C.ML_RISING_WEIGHT) * shares[2] + F.lit(C.ML_HIDDEN_GEM_WEIGHT) * shares[3]) * 100.0)
        .alias("ml_priority_score"),
        "expected_kpi", "residual_kpi", "momentum_score", "external_quality_score",
    ), validation_report([confusions.get(i, {}) for i in range(1, 1 + FOLDS)])
