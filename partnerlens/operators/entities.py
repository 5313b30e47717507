"""Restaurant dimension, identity and the integrated master table (one row per restaurant)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlens.config import TEST_ACCOUNTS
from partnerlens.functions.parsing import strip_space
from partnerlens.functions.text import popular_zone
from partnerlens.operators.bookings import booking_kpis, exclude_entities, first_by_key
from partnerlens.operators.influencers import influencer_kpis
from partnerlens.operators.web import web_traffic
from partnerlens.sources.tables import TAG_TEXT_COLUMNS

ADDITIVE_METRICS = ("total_revenue", "total_bookings", "total_guests", "total_no_shows",
                    "total_temporary_bookings", "kol_views", "kol_likes", "kol_comments", "unique_kols_used",
                    "web_views", "web_revenue")

MASTER_COLUMNS = (
    "restaurant_id", "name", "days_in_advance", *TAG_TEXT_COLUMNS, "weighted_rating_score",
    "total_revenue", "total_bookings", "total_guests", "total_no_shows", "total_temporary_bookings",
    "avg_revenue_per_booking", "no_show_rate", "kol_views", "kol_likes", "kol_comments", "unique_kols_used",
    "web_views", "web_revenue", "restaurant_name_en", "restaurant_name_th", "extracted_location",
    "kol_engagement_rate",
)


def first_tags(tags: DataFrame) -> DataFrame:
    """One tag row per restaurant (lowest src_order) with null text fields set to 'Unknown'."""
    kept = first_by_key(tags, "restaurant_id", ["src_order"])
    return kept.select("restaurant_id", *[F.coalesce(F.col(c), F.lit("Unknown")).alias(c) for c in TAG_TEXT_COLUMNS])


def entity_metadata(listings: DataFrame, tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Listing name and lead time with the restaurant's first tag row and customer rating."""
    return (listings.select("restaurant_id", "name", "days_in_advance")
            .join(first_tags(tags), "restaurant_id", "left")
            .join(ratings.select("restaurant_id", "weighted_rating_score"), "restaurant_id", "left")
            .select("restaurant_id", "name", "days_in_advance", *TAG_TEXT_COLUMNS, "weighted_rating_score"))


def _location(primary_location, places) -> F.Column:
    blank = primary_location.isNull() | (strip_space(primary_location) == "")
    zone = F.when(places.isNotNull() & (places != "Unknown"), popular_zone(places))
    return F.when(~blank, primary_location).otherwise(F.coalesce(zone, F.lit("Bangkok")))


def resolve_identity(listings: DataFrame, catalog: DataFrame, tags: DataFrame) -> DataFrame:
    """English and Thai display names and a location per listed restaurant."""
    cat = catalog.select(F.col("id").alias("restaurant_id"), "name_en", "name_th", "primary_location")
    tag = first_tags(tags).select("restaurant_id", "places")
    rows = listings.select("restaurant_id", "name").join(cat, "restaurant_id", "left").join(tag, "restaurant_id", "left")
    return rows.select(
        "restaurant_id",
        F.coalesce("name_en", "name").alias("restaurant_name_en"),
        F.col("name_th").alias("restaurant_name_th"),
        _location(F.col("primary_location"), F.col("places")).alias("extracted_location"))


def entity_spine(kpis: DataFrame, listings: DataFrame, influencers: DataFrame, traffic: DataFrame) -> DataFrame:
    """Distinct non-null restaurant ids of the booking, listing, influencer and traffic tables."""
    ids = (kpis.select("restaurant_id")
           .unionByName(listings.select("restaurant_id"))
           .unionByName(influencers.select("restaurant_id"))
           .unionByName(traffic.select("restaurant_id")))
    return exclude_entities(ids.filter(F.col("restaurant_id").isNotNull()), TEST_ACCOUNTS).distinct()


def build_master(bookings: DataFrame, listings: DataFrame, tags: DataFrame, ratings: DataFrame,
                 catalog: DataFrame, posts: DataFrame, page_views: DataFrame) -> DataFrame:
    """The integrated master: one row per spine id with dimension, booking, influencer and traffic columns.

    Every source is first reduced to at most one row per restaurant (facts by partial aggregation, tags by
    a top-1 window). The seven keyed sources are then stacked and grouped once by restaurant_id: each
    column has at most one non-null value per restaurant, so the group takes it, and the source flags give
    the spine (ids with bookings, a listing, posts or attributed traffic) and the listed ones. One shuffle on
    the key integrates everything, instead of a chain of joins that each repartition the intermediate. It comes before
    the grouping: a source has one row per restaurant, so grouping ahead of it would sort all rows and merge hardly any.
    """
    kpis = booking_kpis(bookings)
    kols = influencer_kpis(posts)
    traffic = web_traffic(page_views, catalog)
    sources = [
        kpis.withColumn("__spine", F.lit(1)),
        kols.withColumn("__spine", F.lit(1)),
        traffic.withColumn("__spine", F.lit(1)),
        listings.select("restaurant_id", "name", "days_in_advance").withColumn("__spine", F.lit(1))
        .withColumn("__listed", F.lit(1)),
        first_tags(tags),
        ratings.select("restaurant_id", "weighted_rating_score"),
        catalog.select(F.col("id").alias("restaurant_id"), "name_en", "name_th", "primary_location"),
    ]
    stacked = sources[0]
    for src in sources[1:]:
        stacked = stacked.unionByName(src, allowMissingColumns=True)
    value_cols = [c for c in stacked.columns if c not in ("restaurant_id", "__spine", "__listed")]
    grouped = (exclude_entities(stacked.filter(F.col("restaurant_id").isNotNull()), TEST_ACCOUNTS)
               .repartition("restaurant_id").groupBy("restaurant_id")
               .agg(F.max("__spine").alias("__spine"), F.max("__listed").alias("__listed"),
                    *[F.first(c, ignorenulls=True).alias(c) for c in value_cols]))
    joined = grouped.filter(F.col("__spine") == 1)
    filled = joined.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in ADDITIVE_METRICS})
    filled = filled.withColumns({
        "kol_views": F.col("kol_views").cast("double"), "kol_likes": F.col("kol_likes").cast("double"),
        "kol_comments": F.col("kol_comments").cast("double"), "web_revenue": F.col("web_revenue").cast("double"),
        "total_revenue": F.col("total_revenue").cast("double"), "total_bookings": F.col("total_bookings").cast("bigint"),
        "total_guests": F.col("total_guests").cast("bigint"), "total_no_shows": F.col("total_no_shows").cast("bigint"),
        "total_temporary_bookings": F.col("total_temporary_bookings").cast("bigint"),
        "unique_kols_used": F.col("unique_kols_used").cast("bigint"), "web_views": F.col("web_views").cast("bigint"),
    })
    # tags and ratings describe listed restaurants only
    listed_only = [c for c in [*first_tags(tags).columns, "weighted_rating_score"] if c != "restaurant_id"]
    location = F.when(F.col("__listed") == 1, _location(F.col("primary_location"), F.col("places")))
    out = filled.withColumn("extracted_location", location).withColumns(
        {c: F.when(F.col("__listed") == 1, F.col(c)) for c in listed_only}).withColumns({
        "restaurant_name_en": F.coalesce("name_en", "name"),
        "restaurant_name_th": F.col("name_th"),
        "kol_engagement_rate": (F.col("kol_likes") + F.col("kol_comments")) / F.greatest(F.col("kol_views"), F.lit(1.0)),
    })
    return out.select(*MASTER_COLUMNS)


# Reference SQL (DuckDB) for the restaurant dimension row.
ENTITY_METADATA_SQL = """
WITH t AS (
  SELECT restaurant_id,
    COALESCE(primary_cuisine, 'Unknown') AS primary_cuisine, COALESCE(secondary_cuisines, 'Unknown') AS secondary_cuisines,
    COALESCE(primary_dining_style, 'Unknown') AS primary_dining_style,
    COALESCE(secondary_dining_styles, 'Unknown') AS secondary_dining_styles,
    COALESCE(facilities, 'Unknown') AS facilities, COALESCE(primary_place, 'Unknown') AS primary_place,
    COALESCE(places, 'Unknown') AS places, COALESCE(hashtags, 'Unknown') AS hashtags
  FROM (SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY src_order) AS rn FROM tags) WHERE rn = 1
)
SELECT l.restaurant_id, l.name, l.days_in_advance, t.primary_cuisine, t.secondary_cuisines, t.primary_dining_style,
  t.secondary_dining_styles, t.facilities, t.primary_place, t.places, t.hashtags, r.weighted_rating_score
FROM listings l LEFT JOIN t USING (restaurant_id) LEFT JOIN ratings r USING (restaurant_id)
"""

# Reference SQL (DuckDB) for the master table, every column but extracted_location (checked through the
# identity rules instead). Composed from the reference SQL of its sources.
def _master_sql() -> str:
    from partnerlens.operators.bookings import BOOKING_KPIS_SQL
    from partnerlens.operators.influencers import INFLUENCER_KPIS_SQL
    from partnerlens.operators.web import WEB_TRAFFIC_SQL
    return f"""
WITH kpis AS ({BOOKING_KPIS_SQL}), kols AS ({INFLUENCER_KPIS_SQL}), web AS ({WEB_TRAFFIC_SQL}),
meta AS ({ENTITY_METADATA_SQL}),
spine AS (SELECT restaurant_id FROM kpis UNION SELECT restaurant_id FROM listings
          UNION SELECT restaurant_id FROM kols UNION SELECT restaurant_id FROM web),
ids AS (SELECT restaurant_id FROM spine WHERE restaurant_id IS NOT NULL
        AND restaurant_id NOT IN (4503, 4502, 933, 837))
SELECT ids.restaurant_id, meta.name, meta.days_in_advance, meta.primary_cuisine, meta.secondary_cuisines,
  meta.primary_dining_style, meta.secondary_dining_styles, meta.facilities, meta.primary_place, meta.places,
  meta.hashtags, meta.weighted_rating_score,
  COALESCE(kpis.total_revenue, 0.0) AS total_revenue, COALESCE(kpis.total_bookings, 0) AS total_bookings,
  COALESCE(kpis.total_guests, 0) AS total_guests, COALESCE(kpis.total_no_shows, 0) AS total_no_shows,
  COALESCE(kpis.total_temporary_bookings, 0) AS total_temporary_bookings,
  kpis.avg_revenue_per_booking, kpis.no_show_rate,
  COALESCE(kols.kol_views, 0.0) AS kol_views, COALESCE(kols.kol_likes, 0.0) AS kol_likes,
  COALESCE(kols.kol_comments, 0.0) AS kol_comments, COALESCE(kols.unique_kols_used, 0) AS unique_kols_used,
  COALESCE(web.web_views, 0) AS web_views, COALESCE(web.web_revenue, 0.0) AS web_revenue,
  COALESCE(c.name_en, meta.name) AS restaurant_name_en, c.name_th AS restaurant_name_th,
  (COALESCE(kols.kol_likes, 0.0) + COALESCE(kols.kol_comments, 0.0)) / greatest(COALESCE(kols.kol_views, 0.0), 1.0)
    AS kol_engagement_rate
FROM ids LEFT JOIN meta USING (restaurant_id) LEFT JOIN kpis USING (restaurant_id)
  LEFT JOIN kols USING (restaurant_id) LEFT JOIN web USING (restaurant_id)
  LEFT JOIN partner_catalog c ON c.id = ids.restaurant_id
"""


MASTER_WITHOUT_LOCATION_SQL = _master_sql()
