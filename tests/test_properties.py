"""Laws of the jobs over the test tables: ranks, score ranges, keys, error bounds and plan shape."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partnerlens.functions.text import name_similarity
from partnerlens.operators.ranking import exact_quantiles, global_rank
from partnerlens.plans import jobs, stages
from partnerlens.sources.tables import read_table


def brute_force_match(probes, names, threshold, probe_col, name_col):
    """Score every (probe, name) pair: the reference the blocked similarity join must agree with."""
    p = probes.select(F.col(probe_col).alias("__probe")).filter(F.col("__probe").isNotNull()).distinct()
    n = names.select(F.col(name_col).alias("__name")).filter(F.col("__name").isNotNull()).distinct()
    scored = p.crossJoin(n).withColumn("score", name_similarity(F.col("__probe"), F.col("__name")))
    w = Window.partitionBy("__probe").orderBy(F.col("score").desc(), F.col("__name").asc())
    best = scored.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").filter(F.col("score") >= threshold)
    return best.select(F.col("__probe").alias(probe_col), F.col("__name").alias("matched_name"), "score")


def test_global_rank_is_exact_and_partition_independent(spark):
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") % 7).cast("double").alias("score"))
    a = global_rank(df, [("score", True), ("id", False)], "r", rows_per_bucket=300).toPandas()
    b = global_rank(df.repartition(13), [("score", True), ("id", False)], "r", rows_per_bucket=300).toPandas()
    expected = df.toPandas().sort_values(["score", "id"], ascending=[False, True])["id"].tolist()
    assert a.sort_values("r")["id"].tolist() == expected
    assert sorted(a["r"]) == list(range(1, 5001))
    assert a.sort_values("id")["r"].tolist() == b.sort_values("id")["r"].tolist()


def test_running_sum_matches_cumulative_sum(spark):
    df = spark.range(0, 3000).select("id", ((F.col("id") * 37) % 101).cast("double").alias("v"))
    out = global_rank(df, [("v", True), ("id", False)], "pos", running_sums={"cum": "v"}, rows_per_bucket=250)
    pdf = out.toPandas().sort_values("pos")
    assert np.allclose(pdf["cum"].to_numpy(), pdf["v"].cumsum().to_numpy())


def test_scores_in_range_one_row_per_restaurant(spark, sf01):
    s = jobs.priority_score(spark, sf01).toPandas()
    assert s["restaurant_id"].is_unique
    for c in ("internal_score", "momentum_score", "external_quality_score", "stability_score", "final_priority_score"):
        assert s[c].between(0, 100).all()


def test_portfolio_ranks_are_one_to_n(spark, sf01):
    v = jobs.portfolio_ranking(spark, sf01).toPandas().sort_values("overall_rank")
    assert v["overall_rank"].tolist() == list(range(1, len(v) + 1))
    assert (np.diff(v["final_priority_score"].to_numpy()) <= 0).all()


def test_lorenz_curve_ends_at_total(spark, sf01):
    c = jobs.lorenz_curve(spark, sf01).toPandas().sort_values("position")
    assert np.isclose(c["cum_revenue"].iloc[-1], c["restaurant_revenue"].sum())
    assert np.isclose(c["rest_pct_rank"].iloc[-1], 100.0)


def test_approx_unique_kols_error(spark, sf01):
    exact = jobs.influencer_kpis(spark, sf01).select("restaurant_id", "unique_kols_used")
    est = jobs.approx_unique_kols(spark, sf01)
    j = exact.join(est, "restaurant_id", "full").toPandas()
    assert j["unique_kols_used"].notna().all() and j["unique_kols_estimate"].notna().all()
    ok = (j["unique_kols_estimate"] - j["unique_kols_used"]).abs() <= 0.1 * j["unique_kols_used"]
    assert ok.mean() >= 0.95
    assert (j.loc[j["unique_kols_used"] == 0, "unique_kols_estimate"] == 0).all()


def test_approx_top_pages_error(spark, sf01):
    views = read_table(spark, sf01, "page_views")
    exact = (views.filter(F.col("page_path").isNotNull()).groupBy("page_path")
             .agg(F.coalesce(F.sum("screen_page_views"), F.lit(0)).alias("v")).toPandas())
    n = exact["v"].sum()
    tenth = exact["v"].nlargest(10).iloc[-1]
    got = jobs.approx_top_pages(spark, sf01).toPandas().merge(exact, on="page_path")
    assert (got["v"] >= tenth - 0.001 * n).all()
    assert ((got["views_estimate"] - got["v"]).abs() <= 0.001 * n).all()
    must = set(exact.loc[exact["v"] > tenth + 0.001 * n, "page_path"])
    assert must <= set(got["page_path"])


def test_approx_thresholds_within_rank_error(spark, sf01):
    scored = stages.scored_portfolio(spark, sf01)
    approx = jobs.approx_label_thresholds(spark, sf01).first()
    vals = np.sort(scored.select("internal_score").toPandas()["internal_score"].dropna().to_numpy())
    for name, p in (("internal_p25", 0.25), ("internal_p50", 0.5)):
        lo, hi = np.quantile(vals, max(0, p - 0.01)), np.quantile(vals, min(1, p + 0.01))
        assert lo <= approx[name] <= hi


def test_segment_summary_counts_sum_to_view(spark, sf01):
    view = jobs.portfolio_view(spark, sf01)
    from partnerlens.operators import portfolio as pf
    s = pf.segment_summary(view).toPandas()
    assert s["segment"].tolist() == ["Rising", "Hidden Gem", "Stable", "Declining"]
    assert s["restaurants"].sum() == view.count()


def test_booking_scan_prunes_columns_and_no_python_udf(spark, sf01):
    plan = jobs.booking_kpis(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scan and "status" not in scan[0] and "payment_flags" not in scan[0]


def test_master_sources_are_grouped_after_their_shuffle_only(spark, sf001):
    plan = stages.master_table(spark, sf001, materialise=False)._jdf.queryExecution().executedPlan().toString()
    after, before = plan.split("Union", 1)[0].split("Exchange hashpartitioning(restaurant_id", 1)
    assert "SortAggregate" in after and "Aggregate" not in before


@pytest.mark.parametrize("values", [
    [5.0], [2.0, 2.0, 2.0], [None, 1.0, None, 3.0], [0.0, -1.5, 7.25, 7.25, 1e12, -3.0, 0.0, 4.0],
    list(range(1, 1001)) + [None] * 10, [None, None],
])
def test_exact_quantiles_equal_numpy_linear(spark, values):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values],
                               T.StructType([T.StructField("v", T.DoubleType())]))
    probs = [0.0, 0.1, 0.25, 0.4, 0.5, 0.75, 0.95, 1.0]
    got = exact_quantiles(df, {"v": F.col("v")}, {f"q{i}": ("v", p) for i, p in enumerate(probs)}).collect()
    assert len(got) == 1
    present = np.array([v for v in values if v is not None], dtype=float)
    for i, p in enumerate(probs):
        actual = got[0][f"q{i}"]
        if len(present) == 0:
            assert actual is None
        else:
            assert actual == pytest.approx(float(np.quantile(present, p)), rel=1e-12, abs=1e-12)
