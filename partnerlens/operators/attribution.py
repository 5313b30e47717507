"""Which rows of the raw sources reach a restaurant, and which are lost on the way and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlens.functions.parsing import whole_number_id
from partnerlens.functions.text import slug_from_path
from partnerlens.operators import external as ext
from partnerlens.operators.web import catalog_slugs

NO_KEY, UNMATCHED = "no key", "unmatched"


def _lost(rows: DataFrame, source: str, key: Column, found: DataFrame) -> DataFrame:
    """The rows whose key is missing or not among the keys ``found``, each as JSON with the reason."""
    named = rows.select(key.alias("key"), F.to_json(F.struct("*")).alias("row"))
    return named.join(found.toDF("key").distinct(), "key", "left_anti").select(
        F.lit(source).alias("source"), F.when(F.col("key").isNull(), NO_KEY).otherwise(UNMATCHED).alias("reason"),
        F.col("key").cast("string").alias("key"), "row")


def lost_rows(tables: dict[str, DataFrame], names: DataFrame) -> DataFrame:
    """Rows of ten sources that reach no listed restaurant: source, reason, key, row.

    Most name a restaurant by id. Page views name it by the slug in their path, videos by a hashtag and search results by
    their query, both matched to the restaurants' English ``names``.
    """
    listed = tables["listings"].select("restaurant_id")
    parts = [_lost(tables[s], s, F.col("restaurant_id"), listed) for s in ("bookings", "tags", "ratings", "reviews", "map_ratings")]
    parts.append(_lost(tables["partner_catalog"], "partner_catalog", F.col("id"), listed))
    parts.append(_lost(tables["posts"], "posts", whole_number_id("restaurant_code"), listed))
    slugs = catalog_slugs(tables["partner_catalog"]).join(listed, "restaurant_id", "left_semi").select("slug")
    parts.append(_lost(tables["page_views"], "page_views", F.nullif(slug_from_path("page_path"), F.lit("")), slugs))
    tagged = ext.video_hashtags(tables["videos"], keep_all=True)
    parts.append(_lost(tagged, "videos", F.col("hashtag"), ext.hashtag_matches(tables["videos"], names).select("hashtag")))
    query = F.when(F.col("search_query").isNotNull(), F.struct("site", "search_query"))
    matched = ext.search_matches(tables["search_results"], names).select(F.struct("site", "search_query"))
    parts.append(_lost(tables["search_results"], "search_results", query, matched))
    lost = parts[0]
    for part in parts[1:]:
        lost = lost.unionByName(part)
    return lost


SOURCES = ("bookings", "tags", "ratings", "partner_catalog", "posts", "page_views", "reviews", "videos", "search_results",
           "map_ratings")


def attribution_report(tables: dict[str, DataFrame], lost: DataFrame) -> DataFrame:
    """Rows per source: all, without a key, unmatched, linked to a restaurant, and the linked share in percent."""
    counts = None
    for source in SOURCES:
        part = tables[source].agg(F.lit(source).alias("source"), F.count(F.lit(1)).alias("row_count"))
        counts = part if counts is None else counts.unionByName(part)
    reasons = lost.groupBy("source").agg(F.count_if(F.col("reason") == NO_KEY).alias("no_key"),
                                         F.count_if(F.col("reason") == UNMATCHED).alias("unmatched"))
    joined = counts.join(reasons, "source", "left").fillna(0, ["no_key", "unmatched"])
    linked = F.col("row_count") - F.col("no_key") - F.col("unmatched")
    return joined.select("source", "row_count", "no_key", "unmatched", linked.alias("linked"),
                         (F.try_divide(linked, "row_count") * 100).alias("linked_pct"))
