"""Whole-table ranks, running sums and top-k lists that never funnel the table through one task.

``global_rank`` numbers rows 1..n by an order that must end in a unique key. A plain window with no
partition key runs in a single task, so rows are first cut into buckets at boundaries sampled from the
sort key (ties included, since the key ends in the unique column). The boundaries become literals, so a
recomputed partition lands in the same bucket. Each bucket is ranked by an ordinary partitioned window and
shifted by the count (and running sums) of all earlier buckets, taken from a broadcast table of at most
``max_buckets`` rows. The result is exact whatever the boundaries are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.session import cut_lineage

OrderSpec = Sequence[tuple[str, bool]]  # (column, descending)


def _key_parts(order: OrderSpec) -> list[Column]:
    parts = []
    for name, descending in order:
        c = F.col(name)
        parts.append(c.isNull())  # nulls last in either direction
        parts.append(-c if descending else c)
    return parts


def _sort_cols(order: OrderSpec) -> list[Column]:
    return [F.col(n).desc_nulls_last() if d else F.col(n).asc_nulls_last() for n, d in order]


def _py_key(row: Sequence, order: OrderSpec) -> tuple:
    out = []
    for value, (_, descending) in zip(row, order):
        if value is None:
            out += [True, 0]
        else:
            out += [False, -value if descending else value]
    return tuple(out)


def _bucket_expr(key: Column, bounds: list[tuple], types: list[str]) -> Column:
    """Number of boundaries strictly below ``key``: a balanced binary search written as nested CASE."""
    lits = [F.struct(*[F.lit(v).cast(t) for v, t in zip(b, types)]) for b in bounds]

    def node(lo: int, hi: int) -> Column:
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key > lits[mid], node(mid + 1, hi)).otherwise(node(lo, mid))

    return node(0, len(lits))


def global_rank(df: DataFrame, order: OrderSpec, rank_col: str = "rank",
                running_sums: dict[str, str] | None = None, rows_per_bucket: int = 200_000,
                max_buckets: int = 2048, total: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1..n in ``order`` (which must end in a unique column) and running sums.

    ``running_sums`` maps an output column to the column whose running total (up to and including the
    row) it holds.
    """
    running_sums = running_sums or {}
    n = df.count() if total is None else total
    buckets = max(1, min(max_buckets, math.ceil(n / rows_per_bucket)))
    key_cols = [name for name, _ in order]
    if buckets == 1:
        bucketed = df.withColumn("__bucket", F.lit(0))
    else:
        fraction = min(1.0, 40.0 * buckets / max(n, 1))
        sample = df.select(*key_cols).sample(False, fraction, seed=7).collect()
        keys = sorted(_py_key(r, order) for r in sample)
        bounds = []
        for i in range(1, buckets):
            b = keys[min(len(keys) - 1, (i * len(keys)) // buckets)] if keys else None
            if b is not None and (not bounds or b > bounds[-1]):
                bounds.append(b)
        key = F.struct(*_key_parts(order))
        dtypes = dict(df.dtypes)
        types = [t for name, _ in order for t in ("boolean", dtypes[name])]
        bucketed = df.withColumn("__bucket", _bucket_expr(key, bounds, types) if bounds else F.lit(0))
        bucketed = bucketed.repartition(len(bounds) + 1, "__bucket")
    w = Window.partitionBy("__bucket").orderBy(*_sort_cols(order))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = bucketed.withColumn("__local", F.row_number().over(w))
    for out, src in running_sums.items():
        local = local.withColumn(f"__run_{out}", F.sum(src).over(running))
    sizes = bucketed.groupBy("__bucket").agg(
        F.count(F.lit(1)).alias("__n"), *[F.sum(src).alias(f"__tot_{out}") for out, src in running_sums.items()])
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "__bucket",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"),
        *[F.coalesce(F.sum(f"__tot_{out}").over(before), F.lit(0)).alias(f"__off_{out}") for out in running_sums],
    )
    ranked = local.join(F.broadcast(offsets), "__bucket")
    ranked = ranked.withColumn(rank_col, (F.col("__off") + F.col("__local")).cast("bigint"))
    for out in running_sums:
        ranked = ranked.withColumn(out, F.col(f"__off_{out}") + F.col(f"__run_{out}"))
    helpers = ["__bucket", "__local", "__off"] + [f"__run_{o}" for o in running_sums] + \
        [f"__off_{o}" for o in running_sums]
    return ranked.drop(*helpers)


def top_k(df: DataFrame, order: OrderSpec, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ranks 1..k (a distributed take-ordered, then k rows ranked)."""
    head = df.orderBy(*_sort_cols(order)).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*_sort_cols(order))))


def exact_quantiles(df: DataFrame, columns: dict[str, Column], wanted: dict[str, tuple[str, float]]) -> DataFrame:
    """One row of exact, linearly interpolated quantiles (position (n - 1) * p, nulls ignored).

    ``columns`` names the value expressions; ``wanted`` maps each output column to (column name, p).
    Values are reduced to (value, count) pairs with partial aggregation and ranked with ``global_rank``
    (bucketed at sampled boundaries), so no task holds all distinct values, unlike a single-buffer
    percentile aggregate. The pairs are written once, so the input is computed a single time. The two values around each position are picked with conditional minimums over
    the running counts; an input with no values gives null.
    """
    keys = list(columns)
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("__q"), columns[k].cast("double").alias("__x")) for i, k in enumerate(keys)
    ])).alias("__p")).select("__p.*").filter(F.col("__x").isNotNull())
    counts = cut_lineage(pairs.groupBy("__q", "__x").agg(F.count(F.lit(1)).alias("__c")), "quantiles")
    ranked = global_rank(counts, [("__q", False), ("__x", False)], rank_col="__r", running_sums={"__cum": "__c"})
    totals = counts.groupBy("__q").agg(F.sum("__c").alias("__n"))
    earlier = Window.orderBy("__q").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("__qoff", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    within = ranked.join(F.broadcast(totals), "__q").withColumn("__in", F.col("__cum") - F.col("__qoff"))
    aggs = []
    for j, (key, p) in enumerate(wanted.values()):
        i = keys.index(key)
        pos = (F.col("__n") - 1) * F.lit(p)
        lo, hi = F.floor(pos), F.ceil(pos)
        mine = F.col("__q") == i
        aggs += [F.max(F.when(mine, pos)).alias(f"__pos{j}"),
                 F.min(F.when(mine & (F.col("__in") > lo), F.col("__x"))).alias(f"__lo{j}"),
                 F.min(F.when(mine & (F.col("__in") > hi), F.col("__x"))).alias(f"__hi{j}")]
    row = within.agg(*aggs)
    result = []
    for j, out in enumerate(wanted):
        pos, v_lo, v_hi = F.col(f"__pos{j}"), F.col(f"__lo{j}"), F.col(f"__hi{j}")
        lo, hi = F.floor(pos), F.ceil(pos)
        result.append(F.when(lo == hi, v_lo).otherwise((hi - pos) * v_lo + (pos - lo) * v_hi).alias(out))
    return row.select(*result)
