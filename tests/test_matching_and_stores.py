"""Name matching against all pairs, stores stopped between writes, and the exported list."""

from __future__ import annotations

import random
import shutil

import pytest
from pyspark.sql import functions as F
from partnerlens.operators import entities as ent
from partnerlens.plans import jobs
from partnerlens.sources import sinks
from partnerlens.streaming import state, upserts
from tests.conftest import assert_frames_equal
from tests.test_edge_rows import table


def test_booking_state_survives_a_stop_between_writes(spark, tmp_path, monkeypatch):
    a = table(spark, "bookings", [dict(id=1, src_order=1, status="ok"), dict(id=2, src_order=2, status="ok")])
    b = table(spark, "bookings", [dict(id=3, src_order=3, status="ok")])
    root, write = str(tmp_path / "store"), state.write_version

    def stop_at_ledger(df, path, *args):
        if path.endswith("ledger"):
            raise RuntimeError("stopped")
        write(df, path, *args)

    monkeypatch.setattr(state, "write_version", stop_at_ledger)
    with pytest.raises(RuntimeError):
        upserts.merge_booking_batch(a, "a", root)
    monkeypatch.setattr(state, "write_version", write)
    assert upserts.merge_booking_batch(b, "b", root) and upserts.merge_booking_batch(a, "a", root)
    got = {r["id"]: r["rows_seen"] for r in upserts.current_bookings(spark, root).collect()}
    assert got == {1: 1, 2: 1, 3: 1}


def test_batch_rewrites_only_the_buckets_it_touches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "BOOKINGS_PER_BUCKET", 10)
    monkeypatch.setattr(upserts, "RESTAURANTS_PER_BUCKET", 10)
    first = table(spark, "bookings", [dict(id=i, restaurant_id=i, src_order=i, status="ok") for i in (1, 2, 11, 25)])
    second = table(spark, "bookings", [dict(id=11, restaurant_id=11, src_order=30, status="canceled"),
                                       dict(id=12, restaurant_id=12, src_order=31)])
    current, master = str(tmp_path / "current"), str(tmp_path / "master")

    def files(df):
        return {int(f.split("bucket=")[1].split("/")[0]): f for f in df.inputFiles()}

    upserts.merge_booking_batch(first, "1", current)
    upserts.apply_master_batch(spark, {"bookings": first}, "1", master)
    before = [files(upserts.current_bookings(spark, current)), files(upserts.stored_master(spark, master))]
    upserts.merge_booking_batch(second, "2", current)
    upserts.apply_master_batch(spark, {"bookings": second}, "2", master)
    after = [files(upserts.current_bookings(spark, current)), files(upserts.stored_master(spark, master))]
    for old, new in zip(before, after):
        assert set(old) == set(new) == {0, 1, 2}
        assert {b for b in old if old[b] != new[b]} == {1}
    rows = {r["id"]: (r["status"], r["rows_seen"]) for r in upserts.current_bookings(spark, current).collect()}
    assert rows == {1: ("ok", 1), 2: ("ok", 1), 11: ("canceled", 2), 12: (None, 1), 25: ("ok", 1)}
    assert {r["restaurant_id"] for r in upserts.stored_master(spark, master).collect()} == {1, 2, 11, 12, 25}


def test_master_follows_a_slug_that_changes_owner(spark, tmp_path):
    def deliver(owner, order):
        return {"partner_catalog": table(spark, "partner_catalog", [
            dict(id=owner, link="https://x/slug-a", src_order=order), dict(id=3 - owner, link=f"https://x/other-{owner}", src_order=order + 1)])}

    views = table(spark, "page_views", [dict(page_path="/en/restaurants/slug-a", screen_page_views=5, purchase_revenue=1.0)])
    first = deliver(2, 10) | {"page_views": views}
    root = str(tmp_path / "master")
    upserts.apply_master_batch(spark, first, "1", root)
    upserts.apply_master_batch(spark, deliver(1, 1), "2", root)
    inputs = {n: table(spark, n, []) for n in upserts.MASTER_INPUTS} | {
        "page_views": views, "partner_catalog": first["partner_catalog"].unionAll(deliver(1, 1)["partner_catalog"])}
    expected = ent.build_master(*(inputs[n] for n in upserts.MASTER_INPUTS)).toPandas()
    assert_frames_equal(upserts.stored_master(spark, root).toPandas(), expected, "restaurant_id")


def test_deliveries_are_told_apart_by_content(spark):
    a = table(spark, "bookings", [dict(id=1, src_order=1), dict(id=2, src_order=2)])
    b = table(spark, "bookings", [dict(id=1, src_order=1), dict(id=3, src_order=2)])
    assert upserts.content_id({"b": a}) == upserts.content_id({"b": a.repartition(3)}) != upserts.content_id({"b": b})


def test_unlisted_restaurant_has_no_tags_or_rating(spark):
    rows = {n: table(spark, n, []) for n in upserts.MASTER_INPUTS} | {
        "bookings": table(spark, "bookings", [dict(id=1, restaurant_id=5, revenue="100", src_order=1)]),
        "tags": table(spark, "tags", [dict(restaurant_id=5, primary_cuisine="Thai", src_order=1)]),
        "ratings": table(spark, "ratings", [dict(restaurant_id=5, weighted_rating_score=4.5)])}
    row = ent.build_master(*(rows[n] for n in upserts.MASTER_INPUTS)).first()
    assert row["restaurant_id"] == 5 and row["primary_cuisine"] is None and row["weighted_rating_score"] is None


def test_dashboard_queries_share_one_published_view(spark, sf001, tmp_path):
    base = shutil.copytree(sf001, tmp_path / "tables", copy_function=shutil.copyfile)
    first = jobs.portfolio_view(spark, str(base))
    again = jobs.portfolio_kpis(spark, str(base))
    assert again.inputFiles() and set(again.inputFiles()) <= set(first.inputFiles())
    listings = spark.read.parquet(f"{sf001}/listings.parquet")
    extra = listings.limit(1).withColumn("restaurant_id", F.lit(987654321).cast("bigint"))
    listings.unionByName(extra).toPandas().to_parquet(base / "listings.parquet")
    assert jobs.portfolio_view(spark, str(base)).count() == first.count() + 1


def test_csv_export_keeps_edge_spaces_and_order(spark, tmp_path):
    rows = [(i, f"  name {i} " if i % 2 else None) for i in range(40, 0, -1)]
    path = sinks.write_single_csv(spark.createDataFrame(rows, "rank bigint, name string").repartition(4), str(tmp_path), "list", order="rank")
    got = spark.read.schema("rank bigint, name string").option("header", True).option("escape", '"').csv(path).collect()
    assert [tuple(r) for r in got] == sorted(rows)


def test_csv_export_computes_its_rows_in_parallel(spark, tmp_path):
    rows = spark.range(0, 40, 1, 4).select(F.col("id").alias("rank"), F.spark_partition_id().alias("task"))
    path = sinks.write_single_csv(rows, str(tmp_path), "list", order="rank")
    got = spark.read.option("header", True).csv(path).collect()
    assert [int(r["rank"]) for r in got] == list(range(40)) and {r["task"] for r in got} == {"0", "1", "2", "3"}
    empty = sinks.write_single_csv(rows.limit(0), str(tmp_path), "empty", order="rank")
    assert [r["value"] for r in spark.read.text(empty).collect()] == ["rank,task"]
