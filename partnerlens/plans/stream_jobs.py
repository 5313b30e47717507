"""Streaming and incremental jobs over a folder of raw tables.

Each run keeps its checkpoint and state in a fresh folder under the session's work root; pass ``root`` to
resume a previous run instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partnerlens.session import new_run_dir
from partnerlens.sources.sinks import publish_table
from partnerlens.sources.tables import read_table
from partnerlens.streaming import streams, upserts


def booking_kpis_stream(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Per restaurant booking KPIs kept current while the booking export is read as a stream."""
    root = root or new_run_dir(spark, "streams/booking_kpis")
    return streams.run_booking_kpis_stream(spark, base, root, glob="bookings.parquet")


def page_traffic_stream(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Daily web views and revenue per restaurant from the analytics feed read as a stream."""
    root = root or new_run_dir(spark, "streams/page_traffic")
    catalog = read_table(spark, base, "partner_catalog")
    return streams.run_page_traffic_stream(spark, base, catalog, root, glob="page_views.parquet")


def review_intake_stream(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Per restaurant review counts and latest date from reviews read as a stream, with a quarantine."""
    root = root or new_run_dir(spark, "streams/review_intake")
    return streams.run_review_intake_stream(spark, base, root, glob="reviews.parquet")


def ingest_bookings(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The typed booking table, written partitioned by reservation month and read back.

    Row and unreadable-revenue counts are published beside it, under ``<target>_reports/unreadable_revenue``.
    """
    target = target or new_run_dir(spark, "tables/bookings_typed")
    typed, report = upserts.ingest_bookings(read_table(spark, base, "bookings"), target)
    publish_table(report, f"{target}_reports", "unreadable_revenue")
    return typed.select("src_order", "id", "restaurant_id", "revenue_cents", "revenue_readable", "guests",
                        "no_show", "is_temporary", "date", "created_at", "status", "is_seat_lock", "channel",
                        "old_reservation_id", "new_reservation_id")


def booking_current_state(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """One current row per booking after merging the delivered export by booking id."""
    root = root or new_run_dir(spark, "tables/booking_state")
    batch = read_table(spark, base, "bookings")
    upserts.merge_booking_batch(batch, upserts.content_id({"bookings": batch}), root)
    return upserts.current_bookings(spark, root)


def master_upsert(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The stored master after merging the delivered raw tables as one batch."""
    root = root or new_run_dir(spark, "tables/master_store")
    batch = {n: read_table(spark, base, n) for n in upserts.MASTER_INPUTS}
    upserts.apply_master_batch(spark, batch, upserts.content_id(batch), root)
    return upserts.stored_master(spark, root).select(
        "restaurant_id", "total_revenue", "total_bookings", "kol_views", "web_views", "kol_engagement_rate",
        "restaurant_name_en")
