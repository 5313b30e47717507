"""What the segment models share: folds, caps, MLlib forests, metrics and feature selection.

Training data stays a distributed DataFrame; only fitted models and small metric tables (a confusion
matrix of at most classes x classes cells) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlens import config as C
from partnerlens.operators.ranking import exact_quantiles, global_rank

SENTINEL = -1.0e9  # stands in for a missing feature value, below every real value
NOMINAL_LEVELS = {"region_encoded": 11, "cuisine_encoded": 9}  # as codes or as bins, which start one higher
MAX_PARALLEL_FITS = 16


def label_index(col: str = "target_label") -> Column:
    """Class index 0 Declining, 1 Stable, 2 Rising, 3 Hidden Gem."""
    m = F.create_map(*[x for i, s in enumerate(C.SEGMENTS) for x in (F.lit(s), F.lit(float(i)))])
    return m[F.col(col)]


def class_name(idx: Column) -> Column:
    m = F.create_map(*[x for i, s in enumerate(C.SEGMENTS) for x in (F.lit(i), F.lit(s))])
    return m[idx.cast("int")]


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    """Feature vector with missing values set to a sentinel and the code columns marked nominal."""
    cols = []
    for c in features:
        v = F.coalesce(F.col(c).cast("double"), F.lit(SENTINEL))
        if c in NOMINAL_LEVELS:
            v = F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(
                c, metadata={"ml_attr": {"type": "nominal", "num_vals": NOMINAL_LEVELS[c], "name": c}})
        else:
            v = v.alias(c)
        cols.append(v)
    keep = [c for c in df.columns if c not in features]
    prepared = df.select(*keep, *cols)
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(prepared)


def assign_folds(df: DataFrame, k: int = 5, seed: int = 42, stratify: str | None = None,
                 key: str = "restaurant_id", fold_col: str = "fold") -> DataFrame:
    """Shuffled folds 0..k-1, class-balanced when ``stratify`` names a label column.

    Rows are ordered by a seeded hash of the key (then the key), numbered within their class by the
    bucketed global rank minus the class's offset, and dealt round-robin, so fold sizes within a class differ
    by at most one and the assignment does not depend on partitioning.
    """
    strat = F.col(stratify) if stratify else F.lit("")
    rows = df.withColumn("__strat", strat.cast("string")).withColumn(
        "__h", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = global_rank(rows, [("__strat", False), ("__h", False), (key, False)], "__pos")
    offsets = rows.groupBy("__strat").agg(F.count(F.lit(1)).alias("__n"))
    from pyspark.sql import Window
    offsets = offsets.withColumn("__off", F.coalesce(F.sum("__n").over(
        Window.orderBy("__strat").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    j = ranked.join(F.broadcast(offsets.select("__strat", "__off")), "__strat")
    return j.withColumn(fold_col, ((F.col("__pos") - F.col("__off") - 1) % k).cast("int")).drop(
        "__strat", "__h", "__pos", "__off")


def fold_caps(rows: DataFrame, cols: Sequence[str], folds: Sequence[int], q: float = 0.95,
              fold_col: str = "fold") -> dict[int | None, dict[str, float | None]]:
    """The q-quantile of each column over the rows outside each fold, and over all rows (key None)."""
    values, wanted = {}, {}
    for fold in (None, *folds):
        for c in cols:
            values[f"{c}|{fold}"] = F.col(c) if fold is None else F.when(F.col(fold_col) != fold, F.col(c))
            wanted[f"{c}|{fold}"] = (f"{c}|{fold}", q)
    found = exact_quantiles(rows, values, wanted).first()
    return {fold: {c: found[f"{c}|{fold}"] for c in cols} for fold in (None, *folds)}


def clip(df: DataFrame, caps: dict[str, float | None]) -> DataFrame:
    """Replace each capped column by min(value, cap); null stays null."""
    out = {}
    for c, cap in caps.items():
        if cap is not None and c in df.columns:
            out[c] = F.when(F.col(c) > F.lit(cap), F.lit(cap)).otherwise(F.col(c))
    return df.withColumns(out) if out else df


def fit_forests(frames: list[DataFrame], trees: int, max_depth: int = 8, seed: int = 42) -> list:
    """One random forest over all classes per training frame (``features``, ``label``), fitted side by side."""
    forest = RandomForestClassifier(numTrees=trees, maxDepth=max_depth, seed=seed, featureSubsetStrategy="all")
    with ThreadPoolExecutor(max_workers=MAX_PARALLEL_FITS) as pool:
        return list(pool.map(lambda f: forest.fit(f.select("features", F.col("label").cast("double").alias("label"))), frames))


def confusion(pred: DataFrame, label: str = "label", prediction: str = "__pred") -> dict[tuple[int, int], int]:
    """Confusion counts: at most classes x classes cells."""
    rows = pred.groupBy(F.col(label).cast("int").alias("l"), F.col(prediction).cast("int").alias("p")).count().collect()
    return {(r["l"], r["p"]): r["count"] for r in rows}


def metrics_from_confusion(cm: dict[tuple[int, int], int], n_classes: int = len(C.SEGMENTS)) -> dict:
    """Per-class precision, recall, F1 and support (0 on a zero denominator), accuracy, macro and weighted."""
    total = sum(cm.values())
    per = []
    for k in range(n_classes):
        tp = cm.get((k, k), 0)
        predicted = sum(v for (l, p), v in cm.items() if p == k)
        support = sum(v for (l, p), v in cm.items() if l == k)
        prec = tp / predicted if predicted else 0.0
        rec = tp / support if support else 0.0
        f1 = 2 * prec * rec / (prec + rec) if (prec + rec) else 0.0
        per.append((k, prec, rec, f1, support, predicted))
    correct = sum(cm.get((k, k), 0) for k in range(n_classes))
    seen = [x for x in per if x[4] > 0 or x[5] > 0]
    macro_f1 = sum(x[3] for x in seen) / len(seen) if seen else 0.0
    return {"per_class": per, "accuracy": correct / total if total else 0.0, "macro_f1": macro_f1, "total": total}
