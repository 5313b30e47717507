"""Serving-view queries behind the dashboards: ranking, filters, KPIs, summaries, pages, search, exports.

The serving view holds one row per restaurant. Whole-view figures are single aggregates; ranked outputs
use the bucketed global rank or a distributed take-ordered, and only results reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlens import config as C
from partnerlens.functions.parsing import strip_space
from partnerlens.operators.features import cuisine_name, region_name
from partnerlens.operators.ranking import global_rank, top_k

SCORE_ORDER = [("score", True), ("restaurant_id", False)]


def display_name(name_en: F.Column, name: F.Column, rid: F.Column) -> F.Column:
    """English name, else listing name (each only when not blank), else 'Restaurant <id>'."""
    def usable(c: F.Column) -> F.Column:
        return F.when(c.isNotNull() & (strip_space(c) != ""), c)

    return F.coalesce(usable(name_en), usable(name), F.concat(F.lit("Restaurant "), rid.cast("string")))


def portfolio_view(scored: DataFrame, segment_col: str = "target_label",
                   score_col: str = "final_priority_score") -> DataFrame:
    """One ranked serving row per restaurant with display name, segment, score and decoded categories."""
    rows = scored.select(
        "restaurant_id",
        display_name(F.col("restaurant_name_en"), F.col("name"), F.col("restaurant_id")).alias("display_name"),
        F.col(segment_col).alias("segment"),
        F.col(score_col).alias("score"),
        region_name(F.col("region_encoded")).alias("region_name"),
        cuisine_name(F.col("cuisine_encoded")).alias("cuisine_name"),
        "total_revenue", "total_bookings", "web_views", "weighted_rating_score", "gmaps_rating")
    ranked = global_rank(rows, SCORE_ORDER, "overall_rank")
    return ranked.select("restaurant_id", "display_name", "segment", "score", "region_name", "cuisine_name",
                         "overall_rank", "total_revenue", "total_bookings", "web_views", "weighted_rating_score",
                         "gmaps_rating")


def filter_portfolio(view: DataFrame, segments, regions, cuisines, min_score: float,
                     actionable_only: bool = False) -> DataFrame:
    """Rows of the chosen segments, regions and cuisines at or above a minimum score, ranked afresh."""
    cond = (F.col("segment").isin(*segments) if segments else F.lit(False)) & \
        (F.col("region_name").isin(*regions) if regions else F.lit(False)) & \
        (F.col("cuisine_name").isin(*cuisines) if cuisines else F.lit(False)) & \
        (F.col("score") >= F.lit(min_score))
    if actionable_only:
        cond = cond & F.col("segment").isin(*C.ACTIONABLE_SEGMENTS)
    kept = view.filter(F.coalesce(cond, F.lit(False)))
    ranked = global_rank(kept.select("restaurant_id", "display_name", "segment", "score", "region_name",
                                     "cuisine_name"), SCORE_ORDER, "filtered_rank")
    return ranked


def score_bands(view: DataFrame, high: float = 70.0, medium: float = 40.0) -> DataFrame:
    """Priority tier: high above ``high``, medium above ``medium``, else low (null scores are low)."""
    tier = F.when(F.col("score") > high, "high").when(F.col("score") > medium, "medium").otherwise("low")
    return view.select("restaurant_id", "score", tier.alias("tier"))


def category_scores(view: DataFrame) -> DataFrame:
    """Mean score per cuisine, highest first (ties by name); position 1 is the top cuisine."""
    per = view.groupBy("cuisine_name").agg(F.count(F.lit(1)).alias("restaurants"), F.avg("score").alias("mean_score"))
    w = Window.orderBy(F.col("mean_score").desc_nulls_last(), F.col("cuisine_name").asc())
    # One row per cuisine: a bounded handful, so a single ordered window is fine here.
    return per.withColumn("position", F.row_number().over(w).cast("int"))


def portfolio_kpis(view: DataFrame) -> DataFrame:
    """Headline figures: count, count per segment, actionable, mean and max score, top cuisine."""
    seg = F.col("segment")
    head = view.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(seg == "Rising").alias("rising"),
        F.count_if(seg == "Hidden Gem").alias("hidden_gem"),
        F.count_if(seg == "Stable").alias("stable"),
        F.count_if(seg == "Declining").alias("declining"),
        F.coalesce(F.avg("score"), F.lit(0.0)).alias("mean_score"),
        F.max("score").alias("max_score"))
    top = category_scores(view).filter(F.col("position") == 1).select(F.col("cuisine_name").alias("top_cuisine"))
    return head.join(F.broadcast(top), how="left").select(
        "total", "rising", "hidden_gem", "stable", "declining",
        (F.col("rising") + F.col("hidden_gem")).alias("actionable"), "mean_score", "max_score", "top_cuisine")


def segment_summary(view: DataFrame) -> DataFrame:
    """Count, share and mean score of each of the four segments in display order, empty ones included."""
    spark = view.sparkSession
    dims = spark.createDataFrame([(i + 1, s) for i, s in enumerate(C.SEGMENT_DISPLAY_ORDER)],
                                 "position int, segment string")
    per = view.groupBy("segment").agg(F.count(F.lit(1)).alias("__n"), F.avg("score").alias("mean_score"))
    total = view.agg(F.count(F.lit(1)).alias("__total"))
    out = dims.join(F.broadcast(per), "segment", "left").crossJoin(F.broadcast(total))
    n = F.coalesce(F.col("__n"), F.lit(0)).cast("bigint")
    return out.select(
        "position", "segment", n.alias("restaurants"),
        F.when(F.col("__total") > 0, n / F.col("__total") * 100.0).otherwise(F.lit(0.0)).alias("share_pct"),
        "mean_score").orderBy("position")


def segment_breakdown(view: DataFrame) -> DataFrame:
    """Restaurant counts per observed (cuisine, segment) and (region, segment) pair."""
    by_cuisine = view.groupBy(F.col("cuisine_name").alias("value"), "segment").count() \
        .select(F.lit("cuisine").alias("dimension"), "value", "segment", F.col("count").alias("restaurants"))
    by_region = view.groupBy(F.col("region_name").alias("value"), "segment").count() \
        .select(F.lit("region").alias("dimension"), "value", "segment", F.col("count").alias("restaurants"))
    return by_cuisine.unionByName(by_region)


def filter_options(view: DataFrame) -> DataFrame:
    """Sorted distinct choices of each filter and the top score, in one aggregate."""
    return view.agg(
        F.array_sort(F.collect_set("segment")).alias("segments"),
        F.array_sort(F.collect_set("region_name")).alias("regions"),
        F.array_sort(F.collect_set("cuisine_name")).alias("cuisines"),
        F.array_sort(F.collect_set("display_name")).alias("names"),
        F.max("score").alias("max_score"),
    ).withColumn("max_score_ceil", F.ceil("max_score").cast("bigint"))


def paginate(view: DataFrame, page: int, size: int = 10) -> DataFrame:
    """One page of the ranked table, clamped to the last page; rows keep their overall rank."""
    n = view.agg(F.count(F.lit(1)).alias("__n"))
    pages = F.greatest(F.lit(1), F.ceil(F.col("__n") / F.lit(size))).cast("int")
    bounds = n.select(pages.alias("pages")).withColumn(
        "page", F.least(F.greatest(F.lit(page), F.lit(1)), F.col("pages")).cast("int"))
    j = view.crossJoin(F.broadcast(bounds))
    lo = (F.col("page") - 1) * F.lit(size)
    return j.filter((F.col("overall_rank") > lo) & (F.col("overall_rank") <= lo + F.lit(size))).select(
        "overall_rank", "restaurant_id", "display_name", "segment", "score", "page", "pages")


def search_entities(view: DataFrame, text: str, k: int = 8) -> DataFrame:
    """Case-insensitive literal substring search on display names, best scores first, at most k."""
    if text is None or len(text) < 2:
        return view.sparkSession.createDataFrame(
            [], "hit_rank int, restaurant_id bigint, display_name string, score double")
    hits = view.filter(F.instr(F.lower("display_name"), F.lower(F.lit(text))) > 0)
    top = top_k(hits, SCORE_ORDER, k, "hit_rank")
    return top.select(F.col("hit_rank").cast("int"), "restaurant_id", "display_name", "score")


def priority_list(view: DataFrame) -> DataFrame:
    """Actionable rows ranked by score, with rounded score and names for the downloadable list."""
    kept = view.filter(F.col("segment").isin(*C.ACTIONABLE_SEGMENTS))
    ranked = global_rank(kept, SCORE_ORDER, "rank")
    return ranked.select("rank", F.col("display_name").alias("name"), "segment",
                         F.round("score", 1).alias("score"), F.col("cuisine_name").alias("cuisine"),
                         F.col("region_name").alias("region"))


def dashboard_snapshot(view: DataFrame, top_n: int = 300) -> DataFrame:
    """One row: the top ranked rows, headline figures, cuisine means and segment counts."""
    row = F.struct(F.col("overall_rank").cast("bigint").alias("overall_rank"), "restaurant_id", "display_name",
                   "segment", "score", "cuisine_name", "region_name")
    tops = view.filter(F.col("overall_rank") <= top_n).agg(
        F.sort_array(F.collect_list(row)).alias("top_rows"))
    kpis = portfolio_kpis(view).select("total", "actionable", "mean_score", "top_cuisine")
    cuisines = category_scores(view).agg(F.sort_array(F.collect_list(F.struct(
        "position", "cuisine_name", "mean_score"))).alias("__c")).select(
        F.transform("__c", lambda x: F.struct(x["cuisine_name"].alias("cuisine_name"),
                                              x["mean_score"].alias("mean_score"))).alias("cuisine_scores"))
    segs = segment_summary(view).agg(F.sort_array(F.collect_list(F.struct("position", "segment", "restaurants")))
                                     .alias("__s")).select(
        F.transform("__s", lambda x: F.struct(x["segment"].alias("segment"),
                                              x["restaurants"].alias("restaurants"))).alias("segment_counts"))
    out = tops.crossJoin(kpis).crossJoin(cuisines).crossJoin(segs)
    return out.select("top_rows", "total", "actionable", "mean_score", "top_cuisine", "cuisine_scores",
                      "segment_counts")


def opportunity_points(view: DataFrame, scored: DataFrame) -> DataFrame:
    """Platform performance (x) against customer rating (y, 0 when missing) per restaurant."""
    j = view.join(scored.select("restaurant_id", "internal_score"), "restaurant_id", "left")
    return j.select("restaurant_id", F.col("internal_score").alias("x"),
                    F.coalesce("weighted_rating_score", F.lit(0.0)).alias("y"), "score", "display_name", "segment")


PROBABILITIES = ("prob_declining", "prob_stable", "prob_rising", "prob_hidden_gem")


def predicted_view(predictions: DataFrame, scored: DataFrame) -> DataFrame:
    """The serving table ranked by the classifier: every predicted restaurant with its class probabilities, component
    scores and business metrics.

    The latest stored snapshot counts, and of a restaurant's rows there the last prediction. Restaurants that the master
    lacks keep their place, with stand-ins for name, region and cuisine and null metrics.
    """
    day = F.to_date("snapshot_date")
    latest = predictions.agg(F.max(day).alias("latest"))
    kept = ["ml_predicted_segment", *PROBABILITIES, "ml_priority_score"]
    row = F.max(F.struct("prediction_id", *kept)).alias("row")
    newest = (predictions.crossJoin(F.broadcast(latest)).where(day == F.col("latest"))
              .groupBy("restaurant_id").agg(row).select("restaurant_id", "row.*"))
    metrics = ["total_revenue", "total_bookings", "avg_revenue_per_booking", "no_show_rate", "web_views",
               "weighted_rating_score", "internal_score", "momentum_score", "external_quality_score", "gmaps_rating",
               "gmaps_reviews"]
    known = newest.join(scored.select("restaurant_id", "restaurant_name_en", "name", "region_encoded", "cuisine_encoded",
                                      *metrics), "restaurant_id", "left")
    ranked = global_rank(known, [("ml_priority_score", True), ("restaurant_id", False)], "overall_rank")
    return ranked.select(
        "overall_rank", "restaurant_id",
        display_name(F.col("restaurant_name_en"), F.col("name"), F.col("restaurant_id")).alias("display_name"),
        F.col("ml_predicted_segment").alias("segment"), *PROBABILITIES, "ml_priority_score",
        region_name(F.col("region_encoded")).alias("region_name"),
        cuisine_name(F.col("cuisine_encoded")).alias("cuisine_name"), *metrics)


def entity_profile(view: DataFrame, scored: DataFrame, predictions: DataFrame, name: str) -> DataFrame:
    """Profile card of the best-ranked restaurant with exactly this display name: segment, rank, class probabilities
    (of ``predicted_view``), component scores on a 0-100 scale and business metrics, one (metric, value) row each."""
    hit = view.filter(F.col("display_name") == F.lit(name))
    first = top_k(hit, [("overall_rank", False)], 1, "__r").drop("__r")
    extra = scored.select("restaurant_id", "internal_score", "momentum_score", "external_quality_score",
                          "stability_score", "total_guests", "no_show_rate", "avg_revenue_per_booking")
    shares = predictions.select("restaurant_id", *PROBABILITIES)
    card = first.join(extra, "restaurant_id", "left").join(shares, "restaurant_id", "left").select(
        "restaurant_id", "display_name", "segment", "overall_rank",
        *PROBABILITIES, F.col("score").alias("priority_score"), "internal_score", "momentum_score", "external_quality_score",
        (F.col("weighted_rating_score") * 20.0).alias("customer_rating_score"),
        (F.col("gmaps_rating") * 20.0).alias("map_rating_score"),
        F.col("total_revenue").cast("double").alias("total_revenue"),
        F.col("total_bookings").cast("double").alias("total_bookings"),
        F.col("total_guests").cast("double").alias("total_guests"),
        F.col("web_views").cast("double").alias("web_views"),
        F.col("no_show_rate").cast("double").alias("no_show_rate"),
        F.col("avg_revenue_per_booking").cast("double").alias("avg_revenue_per_booking"))
    metrics = [*PROBABILITIES, "priority_score", "internal_score", "momentum_score", "external_quality_score",
               "customer_rating_score", "map_rating_score", "total_revenue", "total_bookings", "total_guests",
               "web_views", "no_show_rate", "avg_revenue_per_booking"]
    return card.unpivot(["restaurant_id", "display_name", "segment", "overall_rank"], metrics, "metric", "value")
