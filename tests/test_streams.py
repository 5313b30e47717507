"""Streaming and incremental jobs: any batching and any restart give the batch result."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from partnerlens.plans import jobs
from partnerlens.sources.tables import read_table
from partnerlens.streaming import streams, upserts
from tests.conftest import assert_frames_equal


def _split_into_files(spark, df, folder, parts, order):
    """Write ``df`` as ``parts`` Parquet files cut along ``order``, to be read one file per batch."""
    ranked = df.withColumn("__part", F.ntile(parts).over(__import__("pyspark").sql.Window.orderBy(order)))
    for p in range(1, parts + 1):
        ranked.filter(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(f"{folder}/part{p:03d}")


def test_booking_stream_in_batches_with_restart_equals_batch(spark, sf001):
    src = tempfile.mkdtemp(prefix="bookings-src-")
    root = tempfile.mkdtemp(prefix="bookings-state-")
    bookings = read_table(spark, sf001, "bookings")
    _split_into_files(spark, bookings, src, 4, "src_order")
    first = streams.run_booking_kpis_stream(spark, src + "/part00[12]", root)
    assert first.count() > 0
    # a second run over the same state resumes: the first two batches are not counted again
    final = streams.run_booking_kpis_stream(spark, src + "/part*", root, max_files=1)
    expected = jobs.booking_kpis(spark, sf001)
    assert_frames_equal(final.toPandas(), expected.toPandas(), "restaurant_id")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_booking_stream_with_lower_src_order_arriving_later(spark, data_root, folder):
    """Batches arrive in reverse src_order, so later batches replace winners kept from earlier ones."""
    base = f"{data_root}/{folder}"
    src = tempfile.mkdtemp(prefix="bookings-rev-src-")
    root = tempfile.mkdtemp(prefix="bookings-rev-state-")
    bookings = read_table(spark, base, "bookings")
    _split_into_files(spark, bookings, src, 3, F.col("src_order").desc())
    final = streams.run_booking_kpis_stream(spark, src + "/part*", root, max_files=1)
    expected = jobs.booking_kpis(spark, base)
    assert_frames_equal(final.toPandas(), expected.toPandas(), "restaurant_id")
    log = spark.read.parquet(f"{root}/kept")
    assert log.filter("replaces").count() > 0


def test_master_upsert_batches_equal_build_master(spark, sf001):
    root = tempfile.mkdtemp(prefix="master-store-")
    tables = {n: read_table(spark, sf001, n) for n in upserts.MASTER_INPUTS}
    for b in range(3):
        batch = {n: df.filter(F.abs(F.xxhash64(*df.columns)) % 3 == b) for n, df in tables.items()}
        assert upserts.apply_master_batch(spark, batch, f"batch-{b}", root)
    again = {n: df.filter(F.abs(F.xxhash64(*df.columns)) % 3 == 1) for n, df in tables.items()}
    assert not upserts.apply_master_batch(spark, again, "batch-1", root)
    stored = upserts.stored_master(spark, root).toPandas()
    expected = jobs.master(spark, sf001).toPandas()
    assert_frames_equal(stored, expected, "restaurant_id")


def test_booking_state_batches_and_replay(spark, sf001):
    root = tempfile.mkdtemp(prefix="booking-state-")
    bookings = read_table(spark, sf001, "bookings")
    for b in range(3):
        upserts.merge_booking_batch(bookings.filter(F.col("src_order") % 3 == b), f"b{b}", root)
    assert not upserts.merge_booking_batch(bookings.filter(F.col("src_order") % 3 == 0), "b0", root)
    one = tempfile.mkdtemp(prefix="booking-state-one-")
    upserts.merge_booking_batch(bookings, "all", one)
    assert_frames_equal(upserts.current_bookings(spark, root).toPandas(),
                        upserts.current_bookings(spark, one).toPandas(), "id")


def test_review_intake_quarantine(spark, sf001):
    root = tempfile.mkdtemp(prefix="reviews-state-")
    out = streams.run_review_intake_stream(spark, sf001, root, glob="reviews.parquet").toPandas()
    assert (out["dated_reviews"] <= out["reviews"]).all()
    bad = streams.quarantined_reviews(spark, root)
    assert bad.count() > 0 and set(r[0] for r in bad.select("reason").distinct().collect()) <= {
        "null restaurant_id", "unparsed review_date"}


def test_page_traffic_counts_rows_however_late_and_resumes_after_a_stop(spark, sf001):
    """The newest days come first, so every later batch is weeks late."""
    src = tempfile.mkdtemp(prefix="views-src-")
    root = tempfile.mkdtemp(prefix="views-state-")
    catalog = read_table(spark, sf001, "partner_catalog")
    _split_into_files(spark, read_table(spark, sf001, "page_views"), src, 4, F.col("view_date").desc())
    streams.run_page_traffic_stream(spark, src + "/part00[12]", catalog, root)
    daily = streams.run_page_traffic_stream(spark, src + "/part*", catalog, root, max_files=1)
    assert daily.count() == daily.select("restaurant_id", "day").distinct().count()
    totals = daily.groupBy("restaurant_id").agg(F.sum("web_views").alias("web_views"), F.sum("web_revenue").alias("web_revenue"))
    assert_frames_equal(totals.toPandas(), jobs.web_traffic(spark, sf001).toPandas(), "restaurant_id")
