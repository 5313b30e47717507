"""Influencer post jobs: hand-typed counts parsed, per-restaurant reach, paid-post efficiency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlens.functions.parsing import loose_count, strict_count, whole_number_id


def normalize_post_metrics(posts: DataFrame) -> DataFrame:
    """Per post views, likes and comments under the strict (scoring) and loose (profiling) readings."""
    return posts.select(
        "post_id",
        strict_count("views").alias("views_strict"), loose_count("views").alias("views_loose"),
        strict_count("likes").alias("likes_strict"), loose_count("likes").alias("likes_loose"),
        strict_count("comments").alias("comments_strict"), loose_count("comments").alias("comments_loose"))


def _keyed_posts(posts: DataFrame) -> DataFrame:
    return posts.withColumn("restaurant_id", whole_number_id("restaurant_code")).filter(
        F.col("restaurant_id").isNotNull())


def influencer_kpis(posts: DataFrame) -> DataFrame:
    """Per restaurant summed post views, likes and comments, and exact distinct influencers."""
    return (_keyed_posts(posts)
            .groupBy("restaurant_id")
            .agg(F.sum(strict_count("views")).alias("kol_views"),
                 F.sum(strict_count("likes")).alias("kol_likes"),
                 F.sum(strict_count("comments")).alias("kol_comments"),
                 F.count_distinct("kol_id").alias("unique_kols_used")))


def approx_unique_kols(posts: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Distinct influencers per restaurant from a HyperLogLog++ sketch (mergeable, fixed memory per group).

    With a relative standard deviation of 2%, an estimate is within 10% of the exact count with very high
    probability; small counts are exact in HLL++'s sparse range.
    """
    return (_keyed_posts(posts)
            .groupBy("restaurant_id")
            .agg(F.approx_count_distinct("kol_id", rsd).cast("bigint").alias("unique_kols_estimate")))


def paid_post_efficiency(posts: DataFrame) -> DataFrame:
    """Price against views per paid post (both loose readings > 0), with cost per view."""
    rows = posts.select("post_id", loose_count("price").alias("price"), loose_count("views").alias("views"))
    return rows.filter((F.col("price") > 0) & (F.col("views") > 0)).withColumn(
        "cost_per_view", F.col("price") / F.col("views"))


_NUM = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _duck_number(expr: str) -> str:
    return f"(CASE WHEN regexp_matches(trim({expr}), {_NUM}) THEN TRY_CAST(trim({expr}) AS DOUBLE) END)"


def _duck_strict(col: str) -> str:
    t = f"replace({col}, ',', '')"
    return (f"COALESCE(CASE WHEN regexp_matches({t}, '[kK]') THEN "
            f"{_duck_number(f'regexp_replace({t}, {chr(39)}[kK]{chr(39)}, {chr(39)}{chr(39)}, {chr(39)}g{chr(39)})')} * 1000.0 "
            f"ELSE {_duck_number(t)} END, 0.0)")


def _duck_loose(col: str) -> str:
    t = f"lower(replace({col}, ',', ''))"
    d = f"regexp_replace({t}, '[^0-9.]', '', 'g')"
    f = f"(CASE WHEN contains({t}, 'm') THEN 1000000.0 WHEN contains({t}, 'k') THEN 1000.0 ELSE 1.0 END)"
    return f"COALESCE({_duck_number(d)} * {f}, 0.0)"


_DUCK_ID = (f"(CASE WHEN regexp_matches(trim(restaurant_code), {_NUM}) "
            f"AND TRY_CAST(trim(restaurant_code) AS DECIMAL(38,6)) = floor(TRY_CAST(trim(restaurant_code) AS DECIMAL(38,6))) "
            f"THEN CAST(TRY_CAST(trim(restaurant_code) AS DECIMAL(38,6)) AS BIGINT) END)")

# Reference SQL (DuckDB) for the per-restaurant influencer reach.
INFLUENCER_KPIS_SQL = f"""
SELECT {_DUCK_ID} AS restaurant_id,
       SUM({_duck_strict('views')}) AS kol_views, SUM({_duck_strict('likes')}) AS kol_likes,
       SUM({_duck_strict('comments')}) AS kol_comments, COUNT(DISTINCT kol_id) AS unique_kols_used
FROM posts WHERE {_DUCK_ID} IS NOT NULL GROUP BY 1
"""

# Reference SQL (DuckDB) for the per-post strict and loose readings.
NORMALIZE_POST_METRICS_SQL = f"""
SELECT post_id,
  {_duck_strict('views')} AS views_strict, {_duck_loose('views')} AS views_loose,
  {_duck_strict('likes')} AS likes_strict, {_duck_loose('likes')} AS likes_loose,
  {_duck_strict('comments')} AS comments_strict, {_duck_loose('comments')} AS comments_loose
FROM posts
"""

# Reference SQL (DuckDB) for paid-post efficiency.
PAID_POST_EFFICIENCY_SQL = f"""
SELECT post_id, price, views, price / views AS cost_per_view FROM (
  SELECT post_id, {_duck_loose('price')} AS price, {_duck_loose('views')} AS views FROM posts
) WHERE price > 0 AND views > 0
"""
