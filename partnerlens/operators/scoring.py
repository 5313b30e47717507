"""Rule-based scores: internal performance, influencer momentum, external quality, priority, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlens import config as C
from partnerlens.functions.stats import min_max_scale
from partnerlens.operators.bookings import first_by_key


def _z(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit(0.0))


def _ln1p_pos(x: F.Column) -> F.Column:
    """ln(1 + max(x, 0)); clipping first keeps the log defined."""
    return F.log1p(F.greatest(x, F.lit(0.0)))


def internal_score(df: DataFrame) -> DataFrame:
    """internal_score = mm(0.7 ln(1 + max(revenue, 0)) + 0.3 ln(1 + bookings)), nulls read as 0."""
    raw = (F.lit(C.INTERNAL_REVENUE_WEIGHT) * _ln1p_pos(_z("total_revenue"))
           + F.lit(C.INTERNAL_BOOKING_WEIGHT) * _ln1p_pos(_z("total_bookings").cast("double")))
    return min_max_scale(df, {"internal_score": raw})


def momentum_score(df: DataFrame) -> DataFrame:
    """momentum = 0.4 mm(ln(1 + views)) + 0.6 mm(ln(1 + likes + comments)), negatives clipped."""
    scaled = min_max_scale(df, {
        "__m_views": _ln1p_pos(_z("kol_views")),
        "__m_eng": _ln1p_pos(_z("kol_likes") + _z("kol_comments")),
    })
    return scaled.withColumn(
        "momentum_score",
        F.lit(C.MOMENTUM_VIEW_WEIGHT) * F.col("__m_views") + F.lit(C.MOMENTUM_ENGAGEMENT_WEIGHT) * F.col("__m_eng"),
    ).drop("__m_views", "__m_eng")


def map_signals(map_ratings: DataFrame) -> DataFrame:
    """Map rating and review count per restaurant from its first (lowest src_order) scrape."""
    first = first_by_key(map_ratings, "restaurant_id", ["src_order"])
    return first.select("restaurant_id", F.col("scraped_rating").alias("gmaps_rating"),
                        F.col("scraped_review_count").cast("double").alias("gmaps_reviews"))


def composite_rating(df: DataFrame) -> DataFrame:
    """Weighted mean of map rating (0.6) and sentiment on a 0-5 scale (0.4) over the signals that are > 0."""
    g = _z("gmaps_rating")
    s = _z("sentiment_score") / F.lit(20.0)
    wg = F.when(g > 0, F.lit(C.MAP_RATING_WEIGHT)).otherwise(F.lit(0.0))
    ws = F.when(s > 0, F.lit(C.SENTIMENT_RATING_WEIGHT)).otherwise(F.lit(0.0))
    num = F.when(g > 0, g * F.lit(C.MAP_RATING_WEIGHT)).otherwise(F.lit(0.0)) + \
        F.when(s > 0, s * F.lit(C.SENTIMENT_RATING_WEIGHT)).otherwise(F.lit(0.0))
    return df.withColumns({
        "sentiment_rating_scale": s,
        "composite_external_rating": F.when((wg + ws) > 0, num / (wg + ws)).otherwise(F.lit(0.0)),
    })


def external_quality_score(df: DataFrame) -> DataFrame:
    """external = mm(composite rating x ln(1 + map reviews))."""
    rated = composite_rating(df).withColumn("reliability_factor", F.log1p(F.greatest(_z("gmaps_reviews"), F.lit(0.0))))
    return min_max_scale(rated, {
        "external_quality_score": F.col("composite_external_rating") * F.col("reliability_factor")})


def priority_score(df: DataFrame) -> DataFrame:
    """stability = 0.5 internal + 0.5 external; final priority = 0.7 momentum + 0.3 stability."""
    return df.withColumns({
        "stability_score": F.lit(0.5) * F.col("internal_score") + F.lit(0.5) * F.col("external_quality_score"),
    }).withColumn(
        "final_priority_score",
        F.lit(C.PRIORITY_MOMENTUM_WEIGHT) * F.col("momentum_score")
        + F.lit(C.PRIORITY_STABILITY_WEIGHT) * F.col("stability_score"))


def validation_status(df: DataFrame, verified_extra: F.Column | None = None) -> DataFrame:
    """First true tag: Cash Cow, Hidden Gem, Viral Hit, Verified, else Unknown."""
    verified = F.coalesce(F.col("gmaps_reviews") > 0, F.lit(False))
    if verified_extra is not None:
        verified = verified | F.coalesce(verified_extra, F.lit(False))
    return df.withColumn(
        "validation_status",
        F.when(F.col("internal_score") > 80, "Cash Cow")
        .when((F.col("external_quality_score") > 60) & (F.col("internal_score") < 30), "Hidden Gem")
        .when(F.col("momentum_score") > 60, "Viral Hit")
        .when(verified, "Verified")
        .otherwise("Unknown"))


def score_all(df: DataFrame) -> DataFrame:
    """Momentum, internal, external, stability, priority and validation on a merged master row set.

    All four scaled quantities share one min/max aggregate, so the input is scanned once for statistics.
    """
    rated = composite_rating(df).withColumn("reliability_factor",
                                            F.log1p(F.greatest(_z("gmaps_reviews"), F.lit(0.0))))
    scaled = min_max_scale(rated, {
        "__m_views": _ln1p_pos(_z("kol_views")),
        "__m_eng": _ln1p_pos(_z("kol_likes") + _z("kol_comments")),
        "internal_score": F.lit(C.INTERNAL_REVENUE_WEIGHT) * _ln1p_pos(_z("total_revenue"))
        + F.lit(C.INTERNAL_BOOKING_WEIGHT) * _ln1p_pos(_z("total_bookings").cast("double")),
        "external_quality_score": F.col("composite_external_rating") * F.col("reliability_factor"),
    })
    scored = scaled.withColumn(
        "momentum_score",
        F.lit(C.MOMENTUM_VIEW_WEIGHT) * F.col("__m_views") + F.lit(C.MOMENTUM_ENGAGEMENT_WEIGHT) * F.col("__m_eng"),
    ).drop("__m_views", "__m_eng")
    return validation_status(priority_score(scored))


def social_priority_score(df: DataFrame) -> DataFrame:
    """The earlier multi-platform scoring over influencer, short-video, social and review-site signals."""
    momentum_raw = (F.lit(0.4) * (_z("kol_views") + _z("tiktok_views"))
                    + F.lit(1.5) * (_z("kol_likes") + _z("tiktok_likes"))
                    + F.lit(0.1) * _z("facebook_likes"))
    external_raw = (F.lit(0.7) * _z("gmaps_rating") + F.lit(0.3) * _z("wongnai_rating")) * \
        F.log1p(F.greatest(_z("gmaps_reviews") + _z("wongnai_reviews"), F.lit(0.0)))
    scaled = min_max_scale(internal_score(df), {
        "momentum_score": _ln1p_pos(momentum_raw),
        "external_quality_score": external_raw,
    })
    extra = (_z("facebook_likes") > 0) | (_z("tiktok_views") > 0)
    return validation_status(priority_score(scaled), verified_extra=extra)


def efficiency_ratios(df: DataFrame) -> DataFrame:
    """Revenue per guest, revenue per web view and bookings per web view; 0 without a positive divisor."""
    def ratio(n: str, d: str) -> F.Column:
        return F.when(F.col(d) > 0, F.col(n) / F.col(d)).otherwise(F.lit(0.0))

    return df.withColumns({
        "revenue_per_guest": ratio("total_revenue", "total_guests"),
        "revenue_per_view": ratio("total_revenue", "web_views"),
        "booking_conversion_rate": ratio("total_bookings", "web_views"),
    })
