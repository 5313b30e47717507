"""Forecast, attribution, lexicon calibration, CSV loading, predicted view and dashboard exports on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from partnerlens.operators import attribution, forecast
from partnerlens.operators import portfolio as pf
from partnerlens.operators import reviews as rv
from partnerlens.plans import jobs, stages
from partnerlens.sources.tables import SCHEMAS, empty_table, read_table


def made(spark, name, rows):
    """Rows of a raw table from dicts; other columns are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[name].names) for r in rows], SCHEMAS[name])


# ---- forecast ------------------------------------------------------------------------------------------------

@pytest.fixture(scope="module")
def forecasts(spark, sf01):
    return forecast.forecast_bookings(read_table(spark, sf01, "bookings")).toPandas()


def test_forecast_beats_the_baseline_in_the_tested_months(forecasts):
    tested = forecasts.dropna(subset=["actual"])
    assert tested["month"].nunique() == 3 and forecasts["month"].nunique() == 4
    assert (forecasts["forecast"] >= 0).all() and not forecasts.duplicated(["restaurant_id", "month"]).any()
    assert (tested["forecast"] - tested["actual"]).abs().mean() < (tested["baseline"] - tested["actual"]).abs().mean()


def test_later_bookings_never_change_an_earlier_forecast(spark, sf01, forecasts):
    month = sorted(forecasts["month"].unique())[1]
    bookings = read_table(spark, sf01, "bookings")
    last = bookings.where("restaurant_id IS NOT NULL").agg(F.max("date")).first()[0]
    changed = bookings.where(F.col("date").isNull() | (F.col("date") < F.lit(month).cast("timestamp_ntz")) | (F.col("date") == F.lit(last)))
    again = forecast.forecast_bookings(changed).toPandas()
    both = forecasts[forecasts["month"] == month].merge(again, on=["restaurant_id", "month"])
    assert len(both) == (forecasts["month"] == month).sum()
    assert np.array_equal(both["forecast_x"], both["forecast_y"]) and np.array_equal(both["baseline_x"], both["baseline_y"])


def test_forecast_rows_levels_and_actuals(spark):
    days = [(1, "2024-01-05"), (1, "2024-03-01"), (1, "2024-03-09"), (1, "2024-05-31"), (2, "2024-05-01"), (3, None), (None, "2024-05-01")]
    rows = [{"id": i, "src_order": i, "restaurant_id": r, "date": d and dt.datetime.fromisoformat(d)} for i, (r, d) in enumerate(days)]
    found = forecast.forecast_bookings(made(spark, "bookings", rows)).toPandas()
    one = found[found["restaurant_id"] == 1].sort_values("month")
    assert [str(m) for m in one["month"]] == ["2024-03-01", "2024-04-01", "2024-05-01", "2024-06-01"]
    assert list(one["actual"].fillna(-1)) == [2, 0, 1, -1]
    assert np.allclose(one["baseline"], [1 / 3, 1, 2 / 3, 1])
    assert [str(m) for m in found[found["restaurant_id"] == 2]["month"]] == ["2024-06-01"] and 3 not in set(found["restaurant_id"])
    assert forecast.forecast_bookings(empty_table(spark, "bookings")).count() == 0


# ---- attribution ----------------------------------------------------------------------------------------------

def test_every_lost_row_is_in_quarantine_with_its_reason(spark):
    tables = {name: empty_table(spark, name) for name in attribution.SOURCES} | {
        "listings": made(spark, "listings", [{"restaurant_id": 1}, {"restaurant_id": 2}]),
        "bookings": made(spark, "bookings", [{"id": i, "restaurant_id": r} for i, r in enumerate([1, 1, 9, None])]),
        "posts": made(spark, "posts", [{"post_id": i, "restaurant_code": c} for i, c in enumerate(["1.0", " 2", "TBD", "77", None])]),
        "partner_catalog": made(spark, "partner_catalog", [{"id": 1, "link": "https://x.test/golden-spoon", "src_order": 1},
                                                           {"id": 5, "link": "https://x.test/gone", "src_order": 2}]),
        "page_views": made(spark, "page_views", [{"page_path": p} for p in (
            "/en/restaurants/golden-spoon/menu", "/en/restaurants/gone", "/en/restaurants/never-seen", "/", None)]),
        "videos": made(spark, "videos", [{"video_id": i, "input": t} for i, t in enumerate(
            ["https://v.test/tag/goldenspoonbkk", "https://v.test/tag/zzzzqqqq", "https://v.test/@profile", None])]),
        "search_results": made(spark, "search_results", [{"result_id": i, "site": s, "search_query": q} for i, (s, q) in enumerate(
            [("facebook", "Golden Spoon Facebook"), ("wongnai", "Golden Spon wongnai"), ("wongnai", "Other Place wongnai"), ("facebook", None)])])}
    names = spark.createDataFrame([("Golden Spoon",)], "restaurant_name_en string")
    lost = attribution.lost_rows(tables, names)
    report = {r["source"]: tuple(r)[1:5] for r in attribution.attribution_report(tables, lost).collect()}
    assert report == {"bookings": (4, 1, 1, 2), "posts": (5, 2, 1, 2), "partner_catalog": (2, 0, 1, 1), "page_views": (5, 2, 2, 1),
                      "videos": (4, 2, 1, 1), "search_results": (4, 1, 1, 2), "tags": (0, 0, 0, 0), "ratings": (0, 0, 0, 0),
                      "reviews": (0, 0, 0, 0), "map_ratings": (0, 0, 0, 0)}
    assert {json.loads(r["row"])["id"]: r["reason"] for r in lost.where("source = 'bookings'").collect()} == {2: "unmatched", 3: "no key"}


# ---- lexicon and column profile ---------------------------------------------------------------------------------

def test_lexicon_words_against_stars(spark):
    texts = ["GOOD food, good food", "bad but good", "Bad!", None, "good", "goods"]
    reviews = made(spark, "reviews", [{"review_id": i, "text_snippet": t} for i, t in enumerate(texts)])
    stars = made(spark, "review_stars", [{"review_id": i, "stars": s} for i, s in enumerate([5, 3, 4, 1, None, 2])])
    lexicon = made(spark, "lexicon", [{"token": t, "valence": v} for t, v in [("good", 2.0), ("bad", -2.0), ("Good", 1.0), ("dull", -1.0)]])
    found = {r["token"]: tuple(r)[2:] for r in rv.calibrate_lexicon(reviews, stars, lexicon).collect()}
    assert found == {"good": (2, 4.0, 0.5, False), "bad": (2, 3.5, 0.0, False), "Good": (0, None, None, False), "dull": (0, None, None, False)}
    flipped = rv.calibrate_lexicon(reviews, stars, lexicon.withColumn("valence", -F.col("valence")))
    assert {r["token"] for r in flipped.where("conflicts").collect()} == {"good"}


def test_csv_exports_load_with_every_character(spark):
    texts = ["plain", " edges ", 'a "quoted", b', "back\\slash\\", "two\nlines", "two\r\nlines", "อาหารไทย 🍜", "N/A", "", None, "nan", "Plain"]
    folder = tempfile.mkdtemp(prefix="exports-")
    reviews = pd.DataFrame({"review_id": range(len(texts)), "restaurant_id": 1, "text_snippet": texts, "review_date": "2024-01-01"})
    for name in jobs.CSV_EXPORTS:
        table = reviews if name == "reviews" else pd.DataFrame(columns=SCHEMAS[name].names)
        table.to_csv(f"{folder}/{name}.csv", index=False)
    found = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in jobs.load_csv_exports(spark, folder).collect()}
    assert found["reviews", "text_snippet"] == (12, 4, pytest.approx(100 / 3), 8)
    assert found["reviews", "restaurant_id"] == (12, 0, 0.0, 1) and found["bookings", "payment_flags"] == (0, 0, 0.0, 0)
    assert len(found) == sum(len(SCHEMAS[n].names) for n in jobs.CSV_EXPORTS)


# ---- serving views ------------------------------------------------------------------------------------------------

def test_predicted_view_takes_the_last_prediction_of_the_latest_day(spark, sf001):
    scored = stages.scored_portfolio(spark, sf001)
    known = scored.where("restaurant_name_en IS NOT NULL").first()
    old, new = dt.datetime(2025, 10, 31), dt.datetime(2025, 11, 30)
    rows = [(1, old, known["restaurant_id"], "Rising", 50.0), (2, new, known["restaurant_id"], "Stable", 90.0),
            (3, new, known["restaurant_id"], "Declining", 10.0), (4, new, -7, "Hidden Gem", 10.0), (5, old, -8, "Rising", 99.0)]
    snapshots = made(spark, "prediction_snapshots", [
        dict(zip(("prediction_id", "snapshot_date", "restaurant_id", "ml_predicted_segment", "ml_priority_score"), r), prob_rising=0.25) for r in rows])
    view = pf.predicted_view(snapshots, scored)
    first, second = view.orderBy("overall_rank").collect()
    assert (first["restaurant_id"], first["display_name"], first["region_name"], first["cuisine_name"]) == (-7, "Restaurant -7", "Unknown", "Other")
    assert first["total_revenue"] is None and second["segment"] == "Declining" and second["total_bookings"] == known["total_bookings"]
    card = pf.entity_profile(stages.serving_view(spark, sf001), scored, view, second["display_name"]).collect()
    shown = {r["metric"]: r["value"] for r in card if r["restaurant_id"] == known["restaurant_id"]}
    assert not shown or shown["prob_rising"] == 0.25


def test_profile_card_shows_class_probabilities(spark, sf001):
    card = {r["metric"]: r["value"] for r in jobs.entity_profile(spark, sf001).collect()}
    assert sum(card[p] for p in pf.PROBABILITIES) == pytest.approx(1, abs=0.01)


def test_dashboard_payload_and_filter_choices(spark, sf001):
    view = stages.serving_view(spark, sf001).toPandas()
    payload = jobs.dashboard_snapshot(spark, sf001).first()
    assert payload["total"] == len(view) and len(payload["top_rows"]) == min(300, len(view))
    assert payload["mean_score"] == pytest.approx(view["score"].mean(), abs=0.01)
    assert {s["segment"]: s["restaurants"] for s in payload["segment_counts"] if s["restaurants"]} == view["segment"].value_counts().to_dict()
    choices = jobs.filter_options(spark, sf001).first().asDict()
    lists = [sorted(set(view[c].dropna())) for c in ("segment", "region_name", "cuisine_name", "display_name")]
    assert all(values in [list(v) for v in choices.values() if isinstance(v, list)] for values in lists)


# ---- signals ------------------------------------------------------------------------------------------------------
