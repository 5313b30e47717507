"""Where to advertise a restaurant: at those whose diners overlap most with its own.

Restaurants are paired through diners they share. A diner of very many restaurants, such as a guest account, would pair
all of these with each other. Such diners are kept as a list on each restaurant instead. Where two restaurants share no
other diner, their overlap depends only on their lists and numbers of diners, so restaurants equal in both are compared
once as a class, of which the first few members are enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlens import config as C
from partnerlens.functions.parsing import is_cancelled
from partnerlens.operators.bookings import _KEPT_CTE, kept_bookings
from partnerlens.operators.outcomes import snapshot_rows
from partnerlens.session import cut_lineage

#: Restaurants from which on a diner is kept in lists. The result does not depend on it.
MANY_RESTAURANTS = 200


def _ranked(rows: DataFrame, of: str, most: int) -> DataFrame:
    """The first partners of each group ``of``: greatest overlap, then most shared diners, then smallest id."""
    order = Window.partitionBy(of).orderBy(F.desc("overlap"), F.desc("shared_diners"), "partner_id")
    return rows.withColumn("partner_rank", F.row_number().over(order)).where(F.col("partner_rank") <= most)


def _overlap(first: str, second: str) -> F.Column:
    return F.col("shared_diners") / (F.col(first) + F.col(second) - F.col("shared_diners"))


def cross_promotion(snapshots: DataFrame, bookings: DataFrame, diners: DataFrame, partners: int = 10,
                    many: int = MANY_RESTAURANTS) -> DataFrame:
    """The partners whose diners overlap most with those of each restaurant last predicted Rising or Hidden Gem."""
    rows = kept_bookings(bookings, ["id", "restaurant_id", "status"]).where(F.col("restaurant_id").isNotNull() & ~is_cancelled("status"))
    visits = cut_lineage(rows.join(diners.where("diner_id IS NOT NULL"), F.col("id") == F.col("booking_id"))
                         .select("restaurant_id", "diner_id").distinct(), "promotion")
    latest = snapshot_rows(snapshots)
    day = latest.agg(F.max("snapshot_date")).first()[0]
    promoted = latest.where((F.col("snapshot_date") == F.lit(day).cast("date")) & F.col("ml_predicted_segment").isin(*C.ACTIONABLE_SEGMENTS))

    busy = visits.groupBy("diner_id").count().where(F.col("count") > many).select("diner_id", F.lit(True).alias("busy"))
    marked = cut_lineage(visits.join(busy, "diner_id", "left").join(
        promoted.select("restaurant_id", F.lit(True).alias("promoted")), "restaurant_id", "left"), "promotion")
    restaurants = cut_lineage(marked.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("n"), F.first("promoted").alias("promoted"),
        F.array_sort(F.collect_list(F.when(F.col("busy"), F.col("diner_id")))).alias("listed")), "promotion")

    usual = marked.where("busy IS NULL")
    pairs = (usual.where("promoted").select("diner_id", "restaurant_id")
             .join(usual.select("diner_id", F.col("restaurant_id").alias("partner_id")), "diner_id")
             .where("restaurant_id != partner_id").groupBy("restaurant_id", "partner_id").agg(F.count(F.lit(1)).alias("usual")))
    one = restaurants.select("restaurant_id", F.col("n").alias("n1"), F.col("listed").alias("listed1"))
    other = restaurants.select(F.col("restaurant_id").alias("partner_id"), F.col("n").alias("n2"), F.col("listed").alias("listed2"))
    paired = (pairs.join(one, "restaurant_id").join(other, "partner_id")
              .withColumn("shared_diners", F.col("usual") + F.size(F.array_intersect("listed1", "listed2")))
              .select("restaurant_id", "partner_id", "shared_diners", _overlap("n1", "n2").alias("overlap")))

    listed = restaurants.where(F.size("listed") > 0)
    classes = cut_lineage(listed.groupBy("listed", "n").agg(F.first("promoted", ignorenulls=True).alias("promoted"))
                          .withColumn("class", F.monotonically_increasing_id()), "promotion")
    members = cut_lineage(listed.join(classes.drop("promoted"), ["listed", "n"]).select("class", "restaurant_id", "promoted"), "promotion")
    by_diner = classes.select("class", "n", "promoted", F.explode("listed").alias("diner_id"))
    alike = (by_diner.where("promoted").select("diner_id", "class", F.col("n").alias("n1"))
             .join(by_diner.select("diner_id", F.col("class").alias("other"), F.col("n").alias("n2")), "diner_id")
             .groupBy("class", "other", "n1", "n2").agg(F.count(F.lit(1)).alias("shared_diners")))
    place = F.row_number().over(Window.partitionBy("class").orderBy("restaurant_id"))
    first = members.withColumn("place", place).where(F.col("place") <= partners + 1).select(
        F.col("class").alias("other"), F.col("restaurant_id").alias("partner_id"))
    by_class = _ranked(alike.join(first, "other").withColumn("overlap", _overlap("n1", "n2")), "class", partners + 1)  # one may be itself
    through_lists = members.where("promoted").join(by_class, "class").where("restaurant_id != partner_id").select(*paired.columns)

    best = paired.unionByName(through_lists).groupBy("restaurant_id", "partner_id").agg(
        F.max("shared_diners").alias("shared_diners"), F.max("overlap").alias("overlap"))
    return _ranked(best, "restaurant_id", partners).select("restaurant_id", "partner_rank", "partner_id", "shared_diners", "overlap")


# Reference SQL (DuckDB) for the closest partners, from all pairs of restaurants that share a diner.
CROSS_PROMOTION_SQL = _KEPT_CTE + """, v AS (
  SELECT DISTINCT restaurant_id AS r, diner_id FROM kept JOIN booking_diners ON id = booking_id
  WHERE restaurant_id IS NOT NULL AND diner_id IS NOT NULL AND NOT COALESCE(lower(trim(status)) IN ('canceled', 'cancelled'), false)
), n AS (SELECT r, count(*) AS n FROM v GROUP BY r
), p AS (
  SELECT restaurant_id AS r FROM (
    SELECT *, CAST(snapshot_date AS DATE) = (SELECT max(CAST(snapshot_date AS DATE)) FROM prediction_snapshots WHERE restaurant_id IS NOT NULL) AS latest
    FROM prediction_snapshots WHERE restaurant_id IS NOT NULL)
  WHERE latest QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY prediction_id DESC) = 1
    AND ml_predicted_segment IN ('Rising', 'Hidden Gem')
), s AS (
  SELECT a.r, b.r AS partner_id, count(*) AS shared FROM v a JOIN v b ON a.diner_id = b.diner_id AND a.r <> b.r
  WHERE a.r IN (SELECT r FROM p) GROUP BY ALL
), o AS (
  SELECT s.*, shared / (x.n + y.n - shared) AS overlap FROM s JOIN n x ON x.r = s.r JOIN n y ON y.r = partner_id
)
SELECT r AS restaurant_id,
  CAST(row_number() OVER (PARTITION BY r ORDER BY overlap DESC, shared DESC, partner_id) AS INTEGER) AS partner_rank,
  partner_id, shared AS shared_diners, overlap
FROM o QUALIFY partner_rank <= 10
"""
