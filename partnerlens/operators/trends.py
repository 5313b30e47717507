"""Reports over time: seasonal growth, traffic against bookings, returning diners, moves between segments.

Facts are first reduced to one row per restaurant and period, so what follows grows with restaurants and periods, not
with bookings or page views. Rows without a restaurant or without the date that a report needs are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.functions.parsing import is_cancelled, revenue_cents
from partnerlens.functions.text import slug_from_path
from partnerlens.operators.bookings import _KEPT_CTE, kept_bookings
from partnerlens.operators.ranking import global_rank
from partnerlens.operators.web import CATALOG_SLUGS_SQL, PAGE_SLUGS_SQL, catalog_slugs
from partnerlens.session import cut_lineage

#: Months that a rolling season covers, and bookings added to both sides so small restaurants do not top the growth list.
SEASON_MONTHS, GROWTH_PRIOR = 3, 5
#: Days within which a diner counts as returning.
RETURN_DAYS = 90


def monthly_momentum(bookings: DataFrame) -> DataFrame:
    """Bookings per restaurant and month, with the last three months against the same season a year earlier.

    ``growth_rank`` orders the restaurants of a month; it and ``growth`` are null where the data begin after the
    earlier season does.
    """
    rows = kept_bookings(bookings, ["restaurant_id", "date", "revenue"]).where("restaurant_id IS NOT NULL AND date IS NOT NULL")
    monthly = cut_lineage(rows.groupBy("restaurant_id", F.trunc("date", "month").alias("booked")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(revenue_cents("revenue")).alias("revenue")), "trends")
    first, last = monthly.agg(F.min("booked"), F.max("booked")).first()
    recent = list(range(SEASON_MONTHS))
    later = F.explode(F.array(*map(F.lit, recent + [12 + k for k in recent]))).alias("later")

    def counted(test) -> F.Column:
        return F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0))

    grown = (monthly.select("*", later).withColumn("month", F.expr("add_months(booked, later)"))
             .where(F.col("month") <= F.lit(last).cast("date"))
             .groupBy("restaurant_id", "month")
             .agg(counted(F.col("later") == 0).alias("bookings"),
                  F.coalesce(F.sum(F.when(F.col("later") == 0, F.col("revenue"))), F.lit(0.0)).alias("revenue"),
                  counted(F.col("later") < 12).alias("bookings_3m"),
                  counted(F.col("later") >= 12).alias("bookings_3m_last_year")))
    known = F.add_months("month", -12 - SEASON_MONTHS + 1) >= F.lit(first).cast("date")
    grown = cut_lineage(grown.withColumn("growth", F.when(known, (F.col("bookings_3m") + GROWTH_PRIOR)
                                                          / (F.col("bookings_3m_last_year") + GROWTH_PRIOR))), "trends")
    compared = grown.where("growth IS NOT NULL")
    ranked = global_rank(compared, [("month", False), ("growth", True), ("restaurant_id", False)], "place")
    # one row per month: how many places the earlier months take
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    taken = compared.groupBy("month").count().select("month", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("taken"))
    ranked = ranked.join(F.broadcast(taken), "month").withColumn("growth_rank", F.col("place") - F.col("taken"))
    columns = [*grown.columns, "growth_rank"]
    rest = grown.where("growth IS NULL").withColumn("growth_rank", F.lit(None).cast("bigint"))
    return ranked.select(*columns).unionByName(rest).select(
        "restaurant_id", "month", "bookings", "revenue", "bookings_3m", "bookings_3m_last_year", "growth", "growth_rank")


def traffic_booking_lag(bookings: DataFrame, page_views: DataFrame, catalog: DataFrame, max_lag: int = 4) -> DataFrame:
    """Correlation of a restaurant's weekly page views with its bookings zero to ``max_lag`` weeks later.

    Weeks without views or bookings count as 0. Sums are exact decimals, so a constant series is recognised as one and
    gives null.
    """
    def week(column: str) -> F.Column:
        return F.trunc(column, "week")

    hits = (page_views.where("page_path IS NOT NULL").groupBy("page_path", week("view_date").alias("week"))
            .agg(F.sum("screen_page_views").alias("views"))
            .withColumn("slug", slug_from_path("page_path")).join(catalog_slugs(catalog), "slug"))
    viewed = cut_lineage(hits.groupBy("restaurant_id", "week").agg(F.coalesce(F.sum("views"), F.lit(0)).alias("views")), "trends")
    start, end = viewed.agg(F.min("week"), F.max("week")).first()
    weeks = (end - start).days // 7 + 1 if start else 0
    booked = (kept_bookings(bookings, ["restaurant_id", "created_at"])
              .groupBy("restaurant_id", week("created_at").alias("week")).agg(F.count(F.lit(1)).alias("bookings"))
              .where(F.col("week").between(F.lit(start).cast("date"), F.lit(end).cast("date"))))
    at = F.coalesce((F.datediff("week", F.lit(start).cast("date")) / 7).cast("int"), F.lit(-100))  # no date: outside the range
    series = (viewed.select("restaurant_id", "week", "views", F.lit(0).alias("bookings"), F.lit(True).alias("has_views"))
              .unionByName(booked.select("restaurant_id", "week", F.lit(0).alias("views"), "bookings", F.lit(False).alias("has_views")))
              .groupBy("restaurant_id", at.alias("at"))
              .agg(F.sum("views").cast("decimal(18,0)").alias("x"), F.sum("bookings").cast("decimal(18,0)").alias("y"),
                   F.max("has_views").alias("has_views")))
    one = Window.partitionBy("restaurant_id").orderBy("at")  # as many rows as weeks at most
    sums = []
    for lag in range(max_lag + 1):
        x = F.when(F.col("at").between(0, weeks - 1 - lag), F.col("x")).otherwise(0)
        y = F.when(F.col("at") >= lag, F.col("y")).otherwise(0)
        sums.append(F.struct(F.lit(lag).alias("lag_weeks"), F.lit(max(0, weeks - lag)).cast("bigint").alias("weeks"),
                             F.sum(x).alias("x"), F.sum(y).alias("y"), F.sum(x * x).alias("xx"), F.sum(y * y).alias("yy"),
                             F.sum(x * F.coalesce(f"y{lag}", F.lit(0))).alias("xy")))
    lagged = series.select("*", *[F.sum("y").over(one.rangeBetween(lag, lag)).alias(f"y{lag}") for lag in range(max_lag + 1)])
    per_lag = (lagged.groupBy("restaurant_id").agg(F.max("has_views").alias("has_views"), F.array(*sums).alias("lags"))
               .where("has_views").select("restaurant_id", F.inline("lags")))

    def spread(a: str, b: str) -> F.Column:
        return (F.col("weeks") * F.col(a + b).cast("decimal(38,0)")).cast("decimal(38,0)") - \
            (F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")).cast("decimal(38,0)")

    varied = (F.col("weeks") >= 2) & (spread("x", "x") > 0) & (spread("y", "y") > 0)
    value = spread("x", "y").cast("double") / (F.sqrt(spread("x", "x").cast("double")) * F.sqrt(spread("y", "y").cast("double")))
    return per_lag.select("restaurant_id", "lag_weeks", "weeks", F.when(varied, value).alias("correlation"))


def cohort_retention(bookings: DataFrame, diners: DataFrame) -> DataFrame:
    """Share of a month's diners who book again at the same restaurant within ``RETURN_DAYS`` of their first booking.

    Cancelled bookings do not count. Only a diner's first and last booking of a month matter: either the month itself
    holds a later one, or the first of the diner's next month there decides. So a guest account with very many bookings
    is reduced before the shuffle like any other diner.
    """
    rows = kept_bookings(bookings, ["id", "restaurant_id", "date", "status"]).where(
        F.col("restaurant_id").isNotNull() & F.col("date").isNotNull() & ~is_cancelled("status"))
    named = rows.join(diners.where("diner_id IS NOT NULL"), F.col("id") == F.col("booking_id"))
    visits = cut_lineage(named.groupBy("restaurant_id", "diner_id", F.trunc("date", "month").alias("cohort_month"))
                         .agg(F.min("date").alias("first"), F.max("date").alias("last")), "trends")
    newest = visits.agg(F.max("last")).first()[0]
    following = F.lead("first").over(Window.partitionBy("restaurant_id", "diner_id").orderBy("cohort_month"))
    again = F.when(F.col("last") > F.col("first"), True).otherwise(
        F.coalesce(F.col("following") <= F.col("first") + F.expr(f"INTERVAL {RETURN_DAYS} DAYS"), F.lit(False)))
    over = F.add_months("cohort_month", 1).cast("timestamp_ntz") + F.expr(f"INTERVAL {RETURN_DAYS} DAYS")
    return (visits.withColumn("following", following).groupBy("restaurant_id", "cohort_month")
            .agg(F.count(F.lit(1)).alias("diners"), F.count_if(again).alias("returned"))
            .select("*", (F.col("returned") / F.col("diners")).alias("retention_rate"),
                    (F.lit(newest).cast("timestamp_ntz") >= over).alias("complete")))


def segment_drift(snapshots: DataFrame) -> DataFrame:
    """Restaurants by their segment in the last two snapshots of the predictions, with the mean change of their score.

    A snapshot is one calendar day; of a restaurant's rows there, that with the highest prediction_id counts. Restaurants
    missing from one of the two are 'Absent' in it.
    """
    day = F.to_date("snapshot_date")
    rows = snapshots.where("restaurant_id IS NOT NULL")
    new = rows.agg(F.max(day)).first()[0]
    old = rows.where(day < F.lit(new).cast("date")).agg(F.max(day)).first()[0]

    def latest(of) -> F.Column:
        row = F.struct("prediction_id", F.col("ml_predicted_segment").alias("segment"), F.col("ml_priority_score").alias("score"))
        return F.max(F.when(day == F.lit(of).cast("date"), row))

    def segment(side: str) -> F.Column:
        return F.when(F.col(side).isNull(), "Absent").otherwise(F.col(side)["segment"])

    pairs = (rows.where(day.isin(*[d for d in (old, new) if d]) if new else F.lit(False)).groupBy("restaurant_id")
             .agg(latest(old).alias("old"), latest(new).alias("new")))
    return (pairs.groupBy(segment("old").alias("from_segment"), segment("new").alias("to_segment"))
            .agg(F.count(F.lit(1)).alias("restaurants"), F.avg(F.col("new.score") - F.col("old.score")).alias("mean_score_change")))


# Reference SQL (DuckDB) for monthly momentum.
MONTHLY_MOMENTUM_SQL = _KEPT_CTE + """, b AS (
  SELECT restaurant_id, CAST(date_trunc('month', date) AS DATE) AS m,
    COALESCE(CASE WHEN regexp_matches(trim(revenue), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
             THEN TRY_CAST(trim(revenue) AS DOUBLE) END, 0.0) AS rev
  FROM kept WHERE restaurant_id IS NOT NULL AND date IS NOT NULL
), ends AS (SELECT min(m) AS f, max(m) AS t FROM b
), months AS (SELECT CAST(unnest(generate_series(f, t, INTERVAL 1 MONTH)) AS DATE) AS month, f FROM ends
), g AS (
  SELECT restaurant_id, month, any_value(f) AS f, count(*) FILTER (WHERE m = month) AS bookings,
    COALESCE(sum(rev) FILTER (WHERE m = month), 0.0) AS revenue,
    count(*) FILTER (WHERE m > month - INTERVAL 3 MONTH) AS bookings_3m,
    count(*) FILTER (WHERE m <= month - INTERVAL 12 MONTH) AS bookings_3m_last_year
  FROM months JOIN b ON m BETWEEN month - INTERVAL 2 MONTH AND month
                     OR m BETWEEN month - INTERVAL 14 MONTH AND month - INTERVAL 12 MONTH
  GROUP BY restaurant_id, month
), r AS (
  SELECT *, CASE WHEN month - INTERVAL 14 MONTH >= f THEN (bookings_3m + 5) / (bookings_3m_last_year + 5) END AS growth FROM g
)
SELECT restaurant_id, month, bookings, revenue, bookings_3m, bookings_3m_last_year, growth,
  CASE WHEN growth IS NOT NULL THEN
    row_number() OVER (PARTITION BY month ORDER BY growth DESC NULLS LAST, restaurant_id) END AS growth_rank
FROM r
"""

# Reference SQL (DuckDB) for the correlation of weekly page views with later bookings, over dense weekly series.
TRAFFIC_BOOKING_LAG_SQL = _KEPT_CTE + f""", cs AS ({CATALOG_SLUGS_SQL}), ps AS ({PAGE_SLUGS_SQL}), hits AS (
  SELECT cs.restaurant_id, CAST(date_trunc('week', view_date) AS DATE) AS week, screen_page_views AS views
  FROM page_views v JOIN ps ON v.page_path = ps.page_path JOIN cs ON ps.slug = cs.slug
), weeks AS (
  SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM hits
), dense AS (
  SELECT r.restaurant_id, w.week, COALESCE(v.n, 0) AS views, COALESCE(b.n, 0) AS bookings
  FROM (SELECT DISTINCT restaurant_id FROM hits) r CROSS JOIN weeks w
  LEFT JOIN (SELECT restaurant_id, week, sum(views) AS n FROM hits GROUP BY ALL) v
    ON v.restaurant_id = r.restaurant_id AND v.week = w.week
  LEFT JOIN (SELECT restaurant_id, CAST(date_trunc('week', created_at) AS DATE) AS week, count(*) AS n FROM kept GROUP BY ALL) b
    ON b.restaurant_id = r.restaurant_id AND b.week = w.week
)
SELECT a.restaurant_id, CAST(l.lag AS INTEGER) AS lag_weeks, count(b.week) AS weeks,
  CASE WHEN count(b.week) >= 2 AND min(a.views) FILTER (WHERE b.week IS NOT NULL) < max(a.views) FILTER (WHERE b.week IS NOT NULL)
        AND min(b.bookings) < max(b.bookings) THEN corr(a.views, b.bookings) END AS correlation
FROM dense a CROSS JOIN range(5) l(lag)
LEFT JOIN dense b ON b.restaurant_id = a.restaurant_id AND b.week = a.week + CAST(7 * l.lag AS INTEGER)
GROUP BY ALL
"""

# Reference SQL (DuckDB) for returning diners, booking by booking.
COHORT_RETENTION_SQL = _KEPT_CTE + """, b AS (
  SELECT restaurant_id, diner_id, date, CAST(date_trunc('month', date) AS DATE) AS m
  FROM kept JOIN booking_diners ON id = booking_id
  WHERE restaurant_id IS NOT NULL AND date IS NOT NULL AND diner_id IS NOT NULL
    AND NOT COALESCE(starts_with(lower(trim(status)), 'cancel'), false)
), firsts AS (SELECT restaurant_id, diner_id, m, min(date) AS t FROM b GROUP BY ALL
), judged AS (
  SELECT *, EXISTS (SELECT 1 FROM b WHERE b.restaurant_id = f.restaurant_id AND b.diner_id = f.diner_id
                    AND b.date > f.t AND b.date <= f.t + INTERVAL 90 DAY) AS back FROM firsts f
)
SELECT restaurant_id, m AS cohort_month, count(*) AS diners, count(*) FILTER (WHERE back) AS returned,
  count(*) FILTER (WHERE back) / count(*) AS retention_rate,
  (SELECT max(date) FROM b) >= m + INTERVAL 1 MONTH + INTERVAL 90 DAY AS complete
FROM judged GROUP BY restaurant_id, m
"""

# Reference SQL (DuckDB) for moves between segments.
SEGMENT_DRIFT_SQL = """
WITH p AS (
  SELECT *, CAST(snapshot_date AS DATE) AS day FROM prediction_snapshots WHERE restaurant_id IS NOT NULL AND snapshot_date IS NOT NULL
), one AS (
  SELECT *, dense_rank() OVER (ORDER BY day DESC) AS age FROM p
  QUALIFY row_number() OVER (PARTITION BY restaurant_id, day ORDER BY prediction_id DESC) = 1
), o AS (SELECT * FROM one WHERE age = 2), n AS (SELECT * FROM one WHERE age = 1)
SELECT CASE WHEN o.day IS NULL THEN 'Absent' ELSE o.ml_predicted_segment END AS from_segment,
  CASE WHEN n.day IS NULL THEN 'Absent' ELSE n.ml_predicted_segment END AS to_segment,
  count(*) AS restaurants, avg(n.ml_priority_score - o.ml_priority_score) AS mean_score_change
FROM o FULL JOIN n ON o.restaurant_id = n.restaurant_id GROUP BY ALL
"""
