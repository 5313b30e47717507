"""Whether marketing a partner pays off: full houses, what became of past predictions, and problems to mend first.

Facts are reduced to restaurants and days, or to distinct values with their counts, before anything is compared, so a
restaurant or a peer group with a large share of all rows costs no more than the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.functions.parsing import is_cancelled
from partnerlens.operators.bookings import _KEPT_CTE, booking_state, kept_bookings
from partnerlens.operators.ranking import global_rank
from partnerlens.session import cut_lineage

CLOCK = r"^([01][0-9]|2[0-3]):[0-5][0-9]$"

#: Calendar days counted before and after a prediction.
OUTCOME_DAYS = 30

#: Figures in which a declining restaurant may fall behind its peers, and whether a lower value is better.
PROBLEM_METRICS = {"no_show_rate": True, "true_cancel_rate": True, "avg_revenue_per_booking": False, "mean_stars": False}


def seat_pressure(bookings: DataFrame) -> DataFrame:
    """How close a restaurant's usual daily peak of seated guests comes to its highest.

    Only valid bookings that were not cancelled, with readable times and at least one guest, are seated. Arrivals and
    departures of one minute are summed first, so a day has at most 2,880 rows however many bookings it holds.
    """
    rows = booking_state(kept_bookings(bookings, [
        "restaurant_id", "date", "status", "adult", "kids", "start_time", "end_time", "for_locking_system", "is_temporary",
        "ack", "arrived", "no_show", "is_valid_reservation"]))
    guests = F.col("adult").cast("bigint") + F.col("kids")
    seated = rows.where((F.col("state") == "valid") & ~is_cancelled("status") & F.col("restaurant_id").isNotNull()
                        & F.col("date").isNotNull() & F.col("start_time").rlike(CLOCK) & F.col("end_time").rlike(CLOCK)
                        & (guests > 0))

    def minute(column: str) -> Column:
        return F.substring(column, 1, 2).cast("int") * 60 + F.substring(column, 4, 2).cast("int")

    start, end = minute("start_time"), minute("end_time")
    moves = F.array(F.struct(start.alias("minute"), guests.alias("change")),
                    F.struct((end + F.when(end < start, 1440).otherwise(0)).alias("minute"), (-guests).alias("change")))
    changes = (seated.select("restaurant_id", F.to_date("date").alias("day"), F.inline(moves))
               .groupBy("restaurant_id", "day", "minute").agg(F.sum("change").alias("change")))
    present = F.sum("change").over(Window.partitionBy("restaurant_id", "day").orderBy("minute"))
    peaks = changes.withColumn("present", present).groupBy("restaurant_id", "day").agg(F.max("present").alias("peak"))
    return (peaks.groupBy("restaurant_id")
            .agg(F.count(F.lit(1)).alias("booked_days"), F.max("peak").alias("peak_guests"),
                 F.min(F.struct((-F.col("peak")).alias("least"), "day"))["day"].alias("peak_day"), F.avg("peak").alias("mean_peak"))
            .withColumn("pressure", F.col("mean_peak") / F.col("peak_guests")))


def daily_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings that were not cancelled, by restaurant and day (``n``)."""
    rows = kept_bookings(bookings, ["restaurant_id", "date", "status"]).where(
        F.col("restaurant_id").isNotNull() & F.col("date").isNotNull() & ~is_cancelled("status"))
    return rows.groupBy("restaurant_id", F.to_date("date").alias("day")).agg(F.count(F.lit(1)).alias("n"))


def snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Labels of each restaurant by the calendar day of the snapshot; its row with the highest prediction_id counts."""
    row = F.max(F.struct("prediction_id", "target_label", "ml_predicted_segment")).alias("row")
    return (snapshots.where("restaurant_id IS NOT NULL AND snapshot_date IS NOT NULL")
            .groupBy("restaurant_id", F.to_date("snapshot_date").alias("snapshot_date")).agg(row)
            .select("restaurant_id", "snapshot_date", "row.target_label", "row.ml_predicted_segment"))


def near_snapshots(daily: DataFrame, snapshots: DataFrame, first: int, last: int) -> DataFrame:
    """Daily rows with every snapshot to which they lie between ``first`` and ``last`` days away, joined by the day."""
    span = F.sequence(F.date_add("snapshot_date", first), F.date_add("snapshot_date", last))
    days = snapshots.select("snapshot_date").distinct().select("snapshot_date", F.explode(span).alias("day"))
    return daily.join(days, "day")


def segment_outcomes(snapshots: DataFrame, bookings: DataFrame) -> DataFrame:
    """Bookings in the 30 days before and after each prediction snapshot, by predicted segment.

    ``lift`` compares a segment's growth with that of all restaurants in the snapshot. ``complete`` tells whether the
    bookings reach the end of the later period.
    """
    daily = cut_lineage(daily_bookings(bookings), "outcomes")
    newest = daily.agg(F.max("day")).first()[0]
    predicted = snapshot_rows(snapshots).select("restaurant_id", "snapshot_date", F.col("ml_predicted_segment").alias("segment"))
    earlier = F.col("day") <= F.col("snapshot_date")
    counts = (near_snapshots(daily, predicted, 1 - OUTCOME_DAYS, OUTCOME_DAYS).groupBy("restaurant_id", "snapshot_date")
              .agg(F.sum(F.when(earlier, F.col("n")).otherwise(0)).alias("before"),
                   F.sum(F.when(earlier, 0).otherwise(F.col("n"))).alias("after")))
    found = (predicted.join(counts, ["restaurant_id", "snapshot_date"], "left").groupBy("snapshot_date", "segment")
             .agg(F.count(F.lit(1)).alias("restaurants"), F.coalesce(F.sum("before"), F.lit(0)).alias("bookings_before"),
                  F.coalesce(F.sum("after"), F.lit(0)).alias("bookings_after"),
                  F.count_if(F.col("after") > F.col("before")).alias("grew")))
    snapshot = Window.partitionBy("snapshot_date")  # one row a segment
    overall = F.try_divide(F.sum("bookings_after").over(snapshot), F.sum("bookings_before").over(snapshot))
    return (found.withColumn("growth", F.try_divide("bookings_after", "bookings_before"))
            .withColumn("lift", F.try_divide(F.col("growth"), overall))
            .withColumn("complete", F.coalesce(F.lit(newest).cast("date") >= F.date_add("snapshot_date", OUTCOME_DAYS), F.lit(False))))


def mean_stars(reviews: DataFrame, stars: DataFrame) -> DataFrame:
    """Mean of the one to five stars that diners gave with their reviews, per restaurant."""
    rated = reviews.select("review_id", "restaurant_id").join(stars.where("stars BETWEEN 1 AND 5"), "review_id")
    return rated.where("restaurant_id IS NOT NULL").groupBy("restaurant_id").agg(F.avg("stars").alias("mean_stars"))


def diagnose_declining(restaurants: DataFrame) -> DataFrame:
    """The figures in which each declining restaurant falls behind restaurants of its region and cuisine.

    Takes one row per restaurant: restaurant_id, target_label, region_name, cuisine_name and the ``PROBLEM_METRICS``.
    Peers are the restaurants of the same region and cuisine that are not declining. Values are turned so that lower is
    better and counted once each; one running count over all groups then gives every value's place and the medians.
    """
    group = ["region_name", "cuisine_name", "metric"]
    metrics = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(name).cast("double").alias("value"),
                                 F.lit(1.0 if lower else -1.0).alias("sign")) for name, lower in PROBLEM_METRICS.items()])
    declining = F.coalesce(F.col("target_label") == "Declining", F.lit(False)).alias("declining")
    rows = cut_lineage(restaurants.select("restaurant_id", "region_name", "cuisine_name", declining, F.inline(metrics))
                       .where("value IS NOT NULL").withColumn("turned", F.col("value") * F.col("sign") + 0.0), "outcomes")
    counts = cut_lineage(rows.groupBy(*group, "sign", "turned").agg(F.count_if(~F.col("declining")).alias("n")), "outcomes")
    placed = cut_lineage(global_rank(counts, [(c, False) for c in (*group, "turned")], "place", {"upto": "n"}), "outcomes")
    groups = placed.groupBy(*group).agg(F.sum("n").alias("peers"), F.min(F.col("upto") - F.col("n")).alias("earlier"))
    within = placed.join(groups, group).withColumn("upto", F.col("upto") - F.col("earlier"))

    def middle(position: Column) -> Column:
        return F.min(F.when(F.col("upto") > position, F.col("turned")))

    half = (F.col("peers") - 1) / 2
    medians = within.groupBy(*group).agg(
        ((middle(F.floor(half)) + middle(F.ceil(half))) / 2 * F.first("sign")).alias("peer_median"))
    better = within.select(*group, "turned", "peers", F.try_divide(F.col("upto") - F.col("n"), F.col("peers")).alias("better_share"))
    found = rows.where("declining").join(better, [*group, "turned"]).join(medians, group)
    order = Window.partitionBy("restaurant_id").orderBy(F.col("better_share").desc_nulls_last(), "metric")
    return found.select("restaurant_id", "metric", "value", "peers", F.when(F.col("peers") > 0, F.col("peer_median")).alias("peer_median"),
                        "better_share", F.row_number().over(order).alias("problem_rank"))


# Reference SQL (DuckDB) for seat pressure: the guests present at every arrival, booking by booking.
SEAT_PRESSURE_SQL = _KEPT_CTE + f""", b AS (
  SELECT restaurant_id AS r, CAST(date AS DATE) AS day, adult + kids AS g,
    60 * CAST(start_time[1:2] AS INTEGER) + CAST(start_time[4:5] AS INTEGER) AS s,
    60 * CAST(end_time[1:2] AS INTEGER) + CAST(end_time[4:5] AS INTEGER) + CASE WHEN end_time < start_time THEN 1440 ELSE 0 END AS e
  FROM kept WHERE restaurant_id IS NOT NULL AND date IS NOT NULL AND adult + kids > 0
    AND regexp_matches(start_time, '{CLOCK}') AND regexp_matches(end_time, '{CLOCK}') AND start_time <> end_time
    AND NOT COALESCE(for_locking_system, false) AND NOT COALESCE(is_temporary, false) AND COALESCE(is_valid_reservation, false)
    AND NOT COALESCE(NOT ack AND arrived AND NOT no_show, false)
    AND NOT COALESCE(lower(trim(status)) IN ('canceled', 'cancelled'), false)
), starts AS (SELECT DISTINCT r, day, s FROM b
), present AS (
  SELECT t.r, t.day, t.s, sum(b.g) AS g FROM starts t JOIN b ON b.r = t.r AND b.day = t.day AND b.s <= t.s AND t.s < b.e GROUP BY ALL
), peaks AS (SELECT r, day, max(g) AS peak FROM present GROUP BY ALL
)
SELECT r AS restaurant_id, count(*) AS booked_days, CAST(max(peak) AS BIGINT) AS peak_guests,
  (SELECT min(day) FROM peaks q WHERE q.r = p.r AND q.peak = (SELECT max(peak) FROM peaks x WHERE x.r = p.r)) AS peak_day,
  avg(peak) AS mean_peak, avg(peak) / max(peak) AS pressure
FROM peaks p GROUP BY r
"""

# Reference SQL (DuckDB) for bookings before and after each prediction snapshot.
SEGMENT_OUTCOMES_SQL = _KEPT_CTE + """, b AS (
  SELECT restaurant_id, CAST(date AS DATE) AS d FROM kept WHERE restaurant_id IS NOT NULL AND date IS NOT NULL
    AND NOT COALESCE(lower(trim(status)) IN ('canceled', 'cancelled'), false)
), p AS (
  SELECT restaurant_id, CAST(snapshot_date AS DATE) AS snapshot_date, ml_predicted_segment AS segment
  FROM prediction_snapshots WHERE restaurant_id IS NOT NULL AND snapshot_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY restaurant_id, CAST(snapshot_date AS DATE) ORDER BY prediction_id DESC) = 1
), c AS (
  SELECT p.*, count(*) FILTER (WHERE d > snapshot_date - 30 AND d <= snapshot_date) AS before,
    count(*) FILTER (WHERE d > snapshot_date AND d <= snapshot_date + 30) AS after
  FROM p LEFT JOIN b ON b.restaurant_id = p.restaurant_id GROUP BY ALL
), a AS (SELECT snapshot_date, sum(after) / nullif(sum(before), 0) AS growth FROM c GROUP BY ALL
)
SELECT c.snapshot_date, segment, count(*) AS restaurants, CAST(sum(before) AS BIGINT) AS bookings_before,
  CAST(sum(after) AS BIGINT) AS bookings_after, count(*) FILTER (WHERE after > before) AS grew,
  sum(after) / nullif(sum(before), 0) AS growth, sum(after) / nullif(sum(before), 0) / nullif(any_value(a.growth), 0) AS lift,
  COALESCE((SELECT max(d) FROM b) >= c.snapshot_date + 30, false) AS complete
FROM c JOIN a ON a.snapshot_date = c.snapshot_date GROUP BY c.snapshot_date, segment
"""
