"""Small hand-built inputs with the awkward rows each operator must handle."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from partnerlens.functions.stats import min_max_scale
from partnerlens.operators import bookings as bk
from partnerlens.operators import entities as ent
from partnerlens.operators import features as feat
from partnerlens.operators import influencers as inf
from partnerlens.operators import ml
from partnerlens.operators import portfolio as pf
from partnerlens.operators import reviews as rv
from partnerlens.operators import scoring as sc
from partnerlens.operators import web
from partnerlens.sources.tables import SCHEMAS


def table(spark, name, rows):
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def test_booking_kpis_dedup_unreadable_revenue_and_test_account(spark):
    rows = [
        dict(id=1, restaurant_id=10, revenue="100", adult=2, kids=0, src_order=1),
        dict(id=1, restaurant_id=10, revenue="100", adult=2, kids=0, src_order=1),
        dict(id=2, restaurant_id=10, revenue="abc", adult=2, kids=None, src_order=2),
        dict(id=3, restaurant_id=837, revenue="500", adult=1, kids=1, src_order=3),
    ]
    out = {r["restaurant_id"]: r for r in bk.booking_kpis(table(spark, "bookings", rows)).collect()}
    assert set(out) == {10}
    r = out[10]
    assert r["total_revenue"] == 100 and r["total_bookings"] == 2 and r["avg_revenue_per_booking"] == 50
    assert r["total_guests"] == 2  # the booking with kids null adds no guests


def test_strict_and_loose_count_readings(spark):
    vals = ["1,234", "1.5K", "1.2M", "-1", None]
    posts = table(spark, "posts", [dict(post_id=i, views=v) for i, v in enumerate(vals)])
    got = {r["post_id"]: (r["views_strict"], r["views_loose"]) for r in inf.normalize_post_metrics(posts).collect()}
    assert [got[i] for i in range(5)] == [(1234, 1234), (1500, 1500), (0, 1200000), (-1, 1), (0, 0)]


def test_web_traffic_attribution(spark):
    catalog = table(spark, "partner_catalog", [
        dict(id=1, link="https://example.com/restaurants/a?x=1", src_order=0),
        dict(id=2, link=None, src_order=1)])
    views = table(spark, "page_views", [
        dict(page_path="/en/restaurants/a/menu", screen_page_views=5, view_date=dt.datetime(2025, 1, 1)),
        dict(page_path="/home", screen_page_views=7, view_date=dt.datetime(2025, 1, 1))])
    assert [(r["restaurant_id"], r["web_views"]) for r in web.web_traffic(views, catalog).collect()] == [(1, 5)]


def test_master_keeps_post_only_restaurant(spark):
    empty = {n: table(spark, n, []) for n in ("bookings", "listings", "tags", "ratings", "partner_catalog",
                                             "page_views")}
    posts = table(spark, "posts", [dict(post_id=1, restaurant_code="55", kol_id="k", views="0", likes="3",
                                        comments="0")])
    m = ent.build_master(empty["bookings"], empty["listings"], empty["tags"], empty["ratings"],
                         empty["partner_catalog"], posts, empty["page_views"]).collect()
    assert len(m) == 1 and m[0]["restaurant_id"] == 55
    assert m[0]["total_bookings"] == 0 and m[0]["avg_revenue_per_booking"] is None
    assert m[0]["kol_engagement_rate"] == 3.0 and len(m[0]) == 29


def test_location_from_popular_zone(spark):
    listings = table(spark, "listings", [dict(restaurant_id=1, name="x")])
    catalog = table(spark, "partner_catalog", [dict(id=1, primary_location="  ", src_order=0)])
    tags = table(spark, "tags", [dict(restaurant_id=1, places="btsroute:x, popularzone:phrom phong", src_order=0)])
    assert ent.resolve_identity(listings, catalog, tags).first()["extracted_location"] == "Phrom Phong"


def _search(spark, site, cells):
    return table(spark, "search_results", [dict(result_id=i, site=site, search_query="q", organic_results=c)
                                           for i, c in enumerate(cells)])


def test_region_and_cuisine_rules(spark):
    places = [None, "iconsiam", "riverside", "phuket, siam", "safari", "zzz"]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(places)], "i int, places string")
    got = [r[0] for r in df.orderBy("i").select(feat.region_code(F.col("places"))).collect()]
    assert got == [0, 1, 4, 7, 5, 6]
    c = spark.createDataFrame([("Japanese", "Thai")], "p string, s string")
    assert c.select(feat.cuisine_code(F.col("p"), F.col("s"))).first()[0] == 1


def test_intents_with_null_text(spark):
    listings = table(spark, "listings", [dict(restaurant_id=1), dict(restaurant_id=2)])
    reviews = table(spark, "reviews", [dict(review_id=1, restaurant_id=1, text_snippet=None)])
    got = {r["restaurant_id"]: r for r in rv.review_intents(listings, reviews).collect()}
    assert got[1]["has_reviews"] == 1 and got[1]["intent_view"] == 0 and got[2]["has_reviews"] == 0


def test_single_review_sentiment(spark):
    scored = spark.createDataFrame([(1, 7, 0.5)], "review_id bigint, restaurant_id bigint, polarity double")
    r = rv.sentiment_summary(scored).first()
    assert r["sentiment_variance"] == 0 and r["sentiment_score"] == 75


def test_review_velocity_window_edges(spark):
    t = dt.datetime(2025, 12, 31)
    offsets = [0, 30, 31, 365, 395, 396]
    reviews = table(spark, "reviews", [dict(review_id=i, restaurant_id=1,
                                            review_date=(t - dt.timedelta(days=d)).strftime("%Y-%m-%d"))
                                       for i, d in enumerate(offsets)])
    r = rv.review_velocity(table(spark, "listings", [dict(restaurant_id=1)]), reviews).first()
    assert (r["reviews_l30d"], r["reviews_yoy_30d"], r["velocity_ratio"]) == (2, 2, 1.0)


def test_constant_column_scales_to_zero(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0)], "id int, x double")
    assert [r["s"] for r in min_max_scale(df, {"s": F.col("x")}).collect()] == [0.0, 0.0]


def test_composite_rating_uses_positive_signals(spark):
    df = spark.createDataFrame([(4.0, 0.0), (0.0, 90.0), (4.0, 90.0), (0.0, 0.0)],
                               "gmaps_rating double, sentiment_score double")
    got = [round(r["composite_external_rating"], 9) for r in sc.composite_rating(df).collect()]
    assert got == [4.0, 4.5, 4.2, 0.0]


def test_validation_precedence(spark):
    df = spark.createDataFrame([(81.0, 10.0, 99.0, 0.0)],
                               "internal_score double, external_quality_score double, momentum_score double, "
                               "gmaps_reviews double")
    assert sc.validation_status(df).first()["validation_status"] == "Cash Cow"


def test_labels_without_external_data_and_threshold_ties(spark):
    rows = [(i, float(s), 0.0, 0.01, 100.0, 1.0) for i, s in enumerate([10, 20, 30, 40, 50])]
    df = spark.createDataFrame(rows, "restaurant_id int, internal_score double, composite_external_rating double, "
                                     "no_show_rate double, avg_revenue_per_booking double, "
                                     "booking_conversion_rate double")
    th = feat.label_thresholds(df)
    assert th.first()["external_p75"] == 999.0
    labels = {r["restaurant_id"]: r["target_label"] for r in feat.segment_labels(df, th).collect()}
    assert "Hidden Gem" not in labels.values()
    assert labels[1] == "Stable"  # 20 is exactly p25, so the strict test fails


def test_pagination_past_the_end(spark):
    view = spark.createDataFrame([(i, i, f"r{i}", "Stable", 100.0 - i) for i in range(1, 24)],
                                 "overall_rank bigint, restaurant_id bigint, display_name string, segment string, "
                                 "score double")
    got = [r["overall_rank"] for r in pf.paginate(view, 9).orderBy("overall_rank").collect()]
    assert got == [21, 22, 23]


def test_metrics_zero_denominators():
    m = ml.metrics_from_confusion({(1, 1): 3, (1, 2): 1})
    per = {k: (p, r, f, s) for k, p, r, f, s, _ in m["per_class"]}
    assert per[0] == (0.0, 0.0, 0.0, 0) and per[2][0] == 0.0 and m["accuracy"] == 0.75


@pytest.mark.parametrize("text,expected", [("k", 0), ("", 0)])
def test_search_needs_two_characters(spark, text, expected):
    view = spark.createDataFrame([(1, "Kitchen", 1.0)], "restaurant_id bigint, display_name string, score double")
    assert pf.search_entities(view, text).count() == expected
