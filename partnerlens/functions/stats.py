"""Population statistics fed back to every row: min-max scaling and sketch quantiles.

Exact quantiles are a distributed rank, ``partnerlens.operators.ranking.exact_quantiles``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def min_max_scale(df: DataFrame, exprs: dict[str, Column], scale: float = 100.0) -> DataFrame:
    """Add columns ``(x - min) / (max - min) * scale`` with min and max over the whole table.

    A constant (or all-null) input gives 0 in every row; otherwise a null value stays null. The statistics
    come from one aggregate (partial per partition, one row at the end), broadcast back to the rows.
    """
    raw = {f"__raw_{name}": expr for name, expr in exprs.items()}
    with_raw = df.withColumns(raw)
    aggs = []
    for name in exprs:
        aggs += [F.min(f"__raw_{name}").alias(f"__min_{name}"), F.max(f"__raw_{name}").alias(f"__max_{name}")]
    stats = with_raw.agg(*aggs)
    joined = with_raw.crossJoin(F.broadcast(stats))
    scaled = {}
    for name in exprs:
        x, lo, hi = F.col(f"__raw_{name}"), F.col(f"__min_{name}"), F.col(f"__max_{name}")
        scaled[name] = F.when(hi.isNull() | (hi == lo), F.lit(0.0)).otherwise((x - lo) / (hi - lo) * F.lit(scale))
    drop = list(raw) + [f"__min_{n}" for n in exprs] + [f"__max_{n}" for n in exprs]
    return joined.withColumns(scaled).drop(*drop)


def approx_quantile(col: Column | str, p: float, accuracy: int = 10000) -> Column:
    """Quantile from a mergeable sketch with rank error at most 1 / accuracy of n; no interpolation."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile_approx(c, F.lit(p), F.lit(accuracy))
