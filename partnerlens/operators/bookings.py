"""Booking export jobs: cleaning, one row per booking, and per-restaurant booking KPIs.

Bookings are the largest fact table. Every job projects the few columns it needs (pruned at the scan),
drops test accounts before any shuffle, deduplicates by booking id with a top-1 window (Spark runs a
partial group limit before the shuffle) and aggregates per restaurant with partial aggregation, so a hot
restaurant holding a large share of rows costs one pre-aggregated row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.config import TEST_ACCOUNTS
from partnerlens.functions.parsing import is_cancelled, normalized_status, revenue_cents, revenue_readable


def _is_true(col: str):
    return F.coalesce(F.col(col), F.lit(False))


def _is_false(col: str):
    return F.coalesce(~F.col(col), F.lit(False))


def exclude_entities(df: DataFrame, ids=TEST_ACCOUNTS, col: str = "restaurant_id") -> DataFrame:
    """Drop rows of the given restaurants; rows with a null id pass."""
    return df.filter(F.col(col).isNull() | ~F.col(col).isin(*ids))


def first_by_key(df: DataFrame, key: str | list[str], order: list, keep: str = "first") -> DataFrame:
    """One whole row per key: the first (or last) in ``order``. The order must decide ties."""
    keys = [key] if isinstance(key, str) else key
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if keep == "last":
        cols = [c.desc() for c in cols]
    w = Window.partitionBy(*keys).orderBy(*cols)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def kept_bookings(bookings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Bookings without test accounts, one row per booking id: the row with the lowest src_order."""
    cols = columns or bookings.columns
    needed = list(dict.fromkeys(["id", "src_order", "restaurant_id"] + cols))
    return first_by_key(exclude_entities(bookings.select(*needed)), "id", ["src_order"]).select(*cols)


def _kpi_aggregate(rows: DataFrame) -> DataFrame:
    both = F.col("adult").isNotNull() & F.col("kids").isNotNull()
    agg = (rows.filter(F.col("restaurant_id").isNotNull())
           .groupBy("restaurant_id")
           .agg(F.sum(revenue_cents("revenue")).alias("total_revenue"),
                F.count("id").alias("total_bookings"),
                F.coalesce(F.sum(F.when(both, F.col("adult") + F.col("kids"))), F.lit(0)).cast("bigint")
                .alias("total_guests"),
                F.count_if(F.coalesce(F.col("no_show"), F.lit(False))).alias("total_no_shows"),
                F.count_if(F.coalesce(F.col("is_temporary"), F.lit(False))).alias("total_temporary_bookings")))
    return agg.select(
        "restaurant_id", "total_revenue", "total_bookings", "total_guests", "total_no_shows",
        "total_temporary_bookings",
        F.try_divide("total_revenue", "total_bookings").alias("avg_revenue_per_booking"),
        F.try_divide("total_no_shows", "total_bookings").alias("no_show_rate"))


KPI_COLUMNS = ["id", "restaurant_id", "revenue", "adult", "kids", "no_show", "is_temporary"]


def booking_kpis(bookings: DataFrame) -> DataFrame:
    """Per restaurant revenue, bookings, guests, no-shows and temporaries after exclusion and dedup."""
    return _kpi_aggregate(kept_bookings(bookings, KPI_COLUMNS))


def booking_kpis_no_dedup(bookings: DataFrame) -> DataFrame:
    """The simpler variant: every export row counts, no test-account exclusion and no dedup."""
    return _kpi_aggregate(bookings.select(*KPI_COLUMNS))


def strict_gmv(bookings: DataFrame) -> DataFrame:
    """Gross merchandise value in baht under the strict revenue filters of the client's definition."""
    rows = kept_bookings(bookings, ["id", "restaurant_id", "revenue", "active", "ack", "no_show", "is_temporary",
                                    "for_locking_system", "channel"])
    rev = revenue_cents("revenue")
    qualifies = (_is_true("active") & _is_true("ack") & _is_false("no_show") & _is_false("is_temporary")
                 & _is_false("for_locking_system") & F.coalesce(F.col("channel") != 5, F.lit(False)) & (rev > 0))
    return (rows.filter(F.col("restaurant_id").isNotNull())
            .groupBy("restaurant_id")
            .agg(F.coalesce(F.sum(F.when(qualifies, rev / F.lit(100.0))), F.lit(0.0)).alias("strict_gmv"),
                 F.count_if(qualifies).alias("qualifying_bookings"),
                 F.count(F.lit(1)).alias("all_bookings")))


def booking_state(df: DataFrame) -> DataFrame:
    """First matching state of a kept booking: seat_lock, unpaid_temporary, awaiting_confirmation, valid,
    else invalid. Null flags never match."""
    t, f = _is_true, _is_false
    seat_lock = t("for_locking_system") | F.coalesce(F.col("start_time") == F.col("end_time"), F.lit(False))
    return df.withColumn(
        "state",
        F.when(seat_lock, "seat_lock")
        .when(t("is_temporary"), "unpaid_temporary")
        .when(f("ack") & t("arrived") & f("no_show"), "awaiting_confirmation")
        .when(t("is_valid_reservation"), "valid")
        .otherwise("invalid"))


def valid_booking_kpis(bookings: DataFrame) -> DataFrame:
    """Counts and no-show rate over valid confirmed reservations, with the set-aside states counted."""
    rows = booking_state(kept_bookings(bookings, [
        "id", "restaurant_id", "revenue", "for_locking_system", "start_time", "end_time", "is_temporary", "ack",
        "arrived", "no_show", "is_valid_reservation", "payment_flags"]))
    valid = F.col("state") == "valid"
    no_payment = F.coalesce(~F.exists("payment_flags", lambda x: F.coalesce(x, F.lit(False))), F.lit(False))
    on_site = valid & (F.col("revenue").isNull() | no_payment)
    agg = (rows.filter(F.col("restaurant_id").isNotNull())
           .groupBy("restaurant_id")
           .agg(F.count_if(valid).alias("valid_bookings"),
                F.count_if(F.col("state") == "seat_lock").alias("seat_locks"),
                F.count_if(F.col("state") == "unpaid_temporary").alias("unpaid_temporary"),
                F.count_if(F.col("state") == "awaiting_confirmation").alias("awaiting_confirmation"),
                F.count_if(valid & F.coalesce(F.col("no_show"), F.lit(False))).alias("valid_no_shows"),
                F.count_if(on_site).alias("pay_on_site")))
    return agg.select("restaurant_id", "valid_bookings", "seat_locks", "unpaid_temporary", "awaiting_confirmation",
                      "valid_no_shows", F.try_divide("valid_no_shows", "valid_bookings").alias("valid_no_show_rate"),
                      "pay_on_site")


def true_cancel_rate(bookings: DataFrame) -> DataFrame:
    """Cancellation rate that treats a cancelled booking linked to an existing successor as an edit.

    The successor check is a left semi join of the cancelled rows' links against the distinct booking ids
    (one shuffle on the id space, no row multiplication).
    """
    rows = kept_bookings(bookings, ["id", "restaurant_id", "status", "new_reservation_id"])
    rows = rows.withColumn("__cancelled", is_cancelled("status"))
    all_ids = bookings.select(F.col("id").alias("__succ")).where(F.col("__succ").isNotNull()).distinct()
    linked = (rows.filter(F.col("__cancelled") & F.col("new_reservation_id").isNotNull())
              .select("id", "new_reservation_id")
              .join(all_ids, F.col("new_reservation_id") == F.col("__succ"), "left_semi")
              .select("id").withColumn("__edit", F.lit(True)))
    flagged = rows.join(linked, "id", "left").withColumn("__edit", F.coalesce("__edit", F.lit(False)))
    agg = (flagged.filter(F.col("restaurant_id").isNotNull())
           .groupBy("restaurant_id")
           .agg(F.count(F.lit(1)).alias("bookings"),
                F.count_if("__edit").alias("edits"),
                F.count_if(F.col("__cancelled") & ~F.col("__edit")).alias("true_cancellations"),
                F.count_if("__cancelled").alias("__cancelled_n")))
    return agg.select(
        "restaurant_id", "bookings", "edits", "true_cancellations",
        F.try_divide(F.col("true_cancellations"), F.nullif(F.col("bookings") - F.col("edits"), F.lit(0)))
        .alias("true_cancel_rate"),
        F.try_divide("__cancelled_n", "bookings").alias("naive_cancel_rate"))


def typed_bookings(bookings: DataFrame) -> DataFrame:
    """The booking export typed for analysis: one row per distinct src_order, revenue coerced, status
    normalised, guests and the seat-lock flag derived. Test accounts are kept."""
    one = first_by_key(bookings, "src_order", ["id"])
    seat_lock = F.coalesce(F.col("for_locking_system"), F.lit(False)) | \
        F.coalesce(F.col("start_time") == F.col("end_time"), F.lit(False))
    return one.select(
        "src_order", "id", "restaurant_id",
        revenue_cents("revenue").alias("revenue_cents"),
        revenue_readable("revenue").alias("revenue_readable"),
        (F.col("adult") + F.col("kids")).cast("int").alias("guests"),
        "no_show", "is_temporary", "date", "created_at",
        normalized_status("status").alias("status"),
        seat_lock.alias("is_seat_lock"),
        "channel", "old_reservation_id", "new_reservation_id")


def internal_score_of(kpis: DataFrame) -> DataFrame:
    """Platform performance 0-100: min-max scaled 0.7 ln(1 + revenue) + 0.3 ln(1 + bookings)."""
    from partnerlens.operators.scoring import internal_score
    return internal_score(kpis).select("restaurant_id", "total_revenue", "total_bookings", "internal_score")


# Reference SQL (DuckDB) for the per-restaurant booking KPIs over the raw table ``bookings``.
BOOKING_KPIS_SQL = """
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY src_order) AS rn
    FROM bookings WHERE restaurant_id IS NULL OR restaurant_id NOT IN (4503, 4502, 933, 837)
  ) WHERE rn = 1
), typed AS (
  SELECT *, COALESCE(CASE WHEN regexp_matches(trim(revenue), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                     THEN TRY_CAST(trim(revenue) AS DOUBLE) END, 0.0) AS rev
  FROM kept
)
SELECT restaurant_id,
       SUM(rev) AS total_revenue,
       COUNT(id) AS total_bookings,
       CAST(COALESCE(SUM(CASE WHEN adult IS NOT NULL AND kids IS NOT NULL THEN adult + kids END), 0) AS BIGINT)
         AS total_guests,
       COUNT(*) FILTER (WHERE COALESCE(no_show, false)) AS total_no_shows,
       COUNT(*) FILTER (WHERE COALESCE(is_temporary, false)) AS total_temporary_bookings,
       SUM(rev) / NULLIF(COUNT(id), 0) AS avg_revenue_per_booking,
       (COUNT(*) FILTER (WHERE COALESCE(no_show, false))) / NULLIF(COUNT(id), 0) AS no_show_rate
FROM typed WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id
"""

# Reference SQL (DuckDB) for the no-dedup variant.
BOOKING_KPIS_NO_DEDUP_SQL = """
WITH typed AS (
  SELECT *, COALESCE(CASE WHEN regexp_matches(trim(revenue), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                     THEN TRY_CAST(trim(revenue) AS DOUBLE) END, 0.0) AS rev
  FROM bookings
)
SELECT restaurant_id, SUM(rev) AS total_revenue, COUNT(id) AS total_bookings,
       CAST(COALESCE(SUM(CASE WHEN adult IS NOT NULL AND kids IS NOT NULL THEN adult + kids END), 0) AS BIGINT)
         AS total_guests,
       COUNT(*) FILTER (WHERE COALESCE(no_show, false)) AS total_no_shows,
       COUNT(*) FILTER (WHERE COALESCE(is_temporary, false)) AS total_temporary_bookings,
       SUM(rev) / NULLIF(COUNT(id), 0) AS avg_revenue_per_booking,
       (COUNT(*) FILTER (WHERE COALESCE(no_show, false))) / NULLIF(COUNT(id), 0) AS no_show_rate
FROM typed WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id
"""

_KEPT_CTE = """
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY src_order) AS rn
    FROM bookings WHERE restaurant_id IS NULL OR restaurant_id NOT IN (4503, 4502, 933, 837)
  ) WHERE rn = 1
)"""

# Reference SQL (DuckDB) for the strict gross merchandise value.
STRICT_GMV_SQL = _KEPT_CTE + """, typed AS (
  SELECT *, COALESCE(CASE WHEN regexp_matches(trim(revenue), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                     THEN TRY_CAST(trim(revenue) AS DOUBLE) END, 0.0) AS rev
  FROM kept
), q AS (
  SELECT *, COALESCE(active = true AND ack = true AND no_show = false AND is_temporary = false
                     AND for_locking_system = false AND channel <> 5 AND rev > 0, false) AS ok FROM typed
)
SELECT restaurant_id, COALESCE(SUM(CASE WHEN ok THEN rev / 100.0 END), 0.0) AS strict_gmv,
       COUNT(*) FILTER (WHERE ok) AS qualifying_bookings, COUNT(*) AS all_bookings
FROM q WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id
"""

# Reference SQL (DuckDB) for the valid-booking KPIs.
VALID_BOOKING_KPIS_SQL = _KEPT_CTE + """, s AS (
  SELECT *, CASE
      WHEN COALESCE(for_locking_system, false) OR COALESCE(start_time = end_time, false) THEN 'seat_lock'
      WHEN COALESCE(is_temporary, false) THEN 'unpaid_temporary'
      WHEN COALESCE(NOT ack, false) AND COALESCE(arrived, false) AND COALESCE(NOT no_show, false)
        THEN 'awaiting_confirmation'
      WHEN COALESCE(is_valid_reservation, false) THEN 'valid'
      ELSE 'invalid' END AS state,
    COALESCE(NOT list_bool_or(list_transform(payment_flags, lambda x: COALESCE(x, false))), false) AS no_pay
  FROM kept
)
SELECT restaurant_id,
  COUNT(*) FILTER (WHERE state = 'valid') AS valid_bookings,
  COUNT(*) FILTER (WHERE state = 'seat_lock') AS seat_locks,
  COUNT(*) FILTER (WHERE state = 'unpaid_temporary') AS unpaid_temporary,
  COUNT(*) FILTER (WHERE state = 'awaiting_confirmation') AS awaiting_confirmation,
  COUNT(*) FILTER (WHERE state = 'valid' AND COALESCE(no_show, false)) AS valid_no_shows,
  (COUNT(*) FILTER (WHERE state = 'valid' AND COALESCE(no_show, false)))
    / NULLIF(COUNT(*) FILTER (WHERE state = 'valid'), 0) AS valid_no_show_rate,
  COUNT(*) FILTER (WHERE state = 'valid' AND (revenue IS NULL OR no_pay)) AS pay_on_site
FROM s WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id
"""

# Reference SQL (DuckDB) for the true cancellation rate.
TRUE_CANCEL_RATE_SQL = _KEPT_CTE + """, c AS (
  SELECT k.*, COALESCE(lower(trim(status)) IN ('canceled', 'cancelled'), false) AS cancelled,
    COALESCE(lower(trim(status)) IN ('canceled', 'cancelled'), false)
      AND COALESCE(new_reservation_id IN (SELECT id FROM bookings WHERE id IS NOT NULL), false) AS edit
  FROM kept k
)
SELECT restaurant_id, COUNT(*) AS bookings,
  COUNT(*) FILTER (WHERE edit) AS edits,
  COUNT(*) FILTER (WHERE cancelled AND NOT edit) AS true_cancellations,
  (COUNT(*) FILTER (WHERE cancelled AND NOT edit)) / NULLIF(COUNT(*) - COUNT(*) FILTER (WHERE edit), 0)
    AS true_cancel_rate,
  (COUNT(*) FILTER (WHERE cancelled)) / COUNT(*) AS naive_cancel_rate
FROM c WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id
"""
