"""Next segments, and reports on where marketing pays off, on the shared tables and on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from partnerlens.operators import next_segment, outcomes, promotion
from partnerlens.sources.tables import empty_table, read_table
from tests.test_reports import made


def test_next_segments_beat_no_change_and_ignore_what_comes_later(spark, sf01):
    snapshots, bookings = (read_table(spark, sf01, n) for n in ("prediction_snapshots", "bookings"))
    found = next_segment.predict_next_segments(snapshots, bookings)
    rows = found.toPandas()
    chances = rows[list(next_segment.PROBABILITIES)]
    assert np.allclose(chances.sum(axis=1), 1, atol=1e-9) and (chances.to_numpy() >= 0).all()
    assert rows["as_of"].nunique() == 2 and not rows.duplicated(["restaurant_id", "as_of"]).any()
    tested = rows.dropna(subset=["last_label", "actual_label"])
    right, unchanged = (tested[c] == tested["actual_label"] for c in ("predicted_label", "last_label"))
    assert right.mean() > unchanged.mean() + 0.05
    quality = next_segment.prediction_quality(found).toPandas().set_index("guess")
    assert np.isclose(quality.loc["predicted_label", "accuracy"], right.mean())
    assert np.isclose(quality.loc["last_label", "accuracy"], unchanged.mean())

    day = rows["as_of"].min()
    earlier = next_segment.predict_next_segments(snapshots.where(F.to_date("snapshot_date") <= F.lit(day)),
                                                 bookings.where(F.to_date("date") <= F.lit(day))).toPandas()
    both = rows[rows["as_of"] == day].merge(earlier, on=["restaurant_id", "as_of"])
    assert len(both) == len(earlier) == (rows["as_of"] == day).sum() and earlier["actual_label"].isna().all()
    for column in (*next_segment.PROBABILITIES, "predicted_label"):
        assert (both[column + "_x"] == both[column + "_y"]).all()


def test_one_move_shifts_the_chances_of_its_kind(spark):
    labels = {1: [(1, "Stable"), (2, "Rising")], 2: [(2, "Stable")]}
    rows = [{"prediction_id": 10 * r + m, "restaurant_id": r, "snapshot_date": dt.datetime(2024, m, 1), "target_label": label,
             "ml_predicted_segment": "Stable"} for r, moves in labels.items() for m, label in moves]
    found = {r["restaurant_id"]: r for r in next_segment.predict_next_segments(
        made(spark, "prediction_snapshots", rows), empty_table(spark, "bookings")).collect()}
    share = 0.25
    for _ in range(2):  # all restaurants, then the same predicted segment
        share = (1 + 10 * share) / 11
    assert np.isclose(found[1]["prob_rising"], share)  # nothing moved on from Rising yet, so narrower kinds add nothing
    for _ in range(2):
        share = (1 + 10 * share) / 11
    assert np.isclose(found[2]["prob_rising"], share) and found[2]["predicted_label"] == "Rising"


def test_outcome_reports_of_empty_tables_are_empty(spark):
    snapshots, bookings = (empty_table(spark, n) for n in ("prediction_snapshots", "bookings"))
    assert next_segment.predict_next_segments(snapshots, bookings).count() == 0
    assert outcomes.segment_outcomes(snapshots, bookings).count() == 0
    assert outcomes.seat_pressure(bookings).count() == 0


def test_guests_leaving_make_room_for_those_arriving(spark):
    day = dt.datetime(2024, 5, 1, 12)
    sittings = [("18:00", "20:00", 4), ("20:00", "22:00", 5), ("21:00", "01:00", 2), ("25:00", "26:00", 9), ("23:30", "00:30", 1)]
    rows = [{"id": i, "src_order": i, "restaurant_id": 1, "date": day, "start_time": s, "end_time": e, "adult": g, "kids": 0,
             "is_valid_reservation": True} for i, (s, e, g) in enumerate(sittings)]
    rows.append(rows[0] | {"id": 9, "src_order": 9, "date": day + dt.timedelta(days=1), "adult": 3})
    found = outcomes.seat_pressure(made(spark, "bookings", rows)).first()
    assert (found["booked_days"], found["peak_guests"], found["peak_day"]) == (2, 7, day.date())
    assert found["mean_peak"] == 5 and np.isclose(found["pressure"], 5 / 7)


def test_partners_do_not_depend_on_how_busy_diners_are_kept(spark):
    rng = random.Random(5)
    visits = [(r, d) for r in range(1, 61) for d in range(40) if rng.random() < (0.8 if d < 2 else 0.3 if d < 5 else 0.03)]
    bookings = made(spark, "bookings", [{"id": i, "src_order": i, "restaurant_id": r} for i, (r, _) in enumerate(visits)])
    diners = made(spark, "booking_diners", [{"booking_id": i, "diner_id": d} for i, (_, d) in enumerate(visits)])
    snapshots = made(spark, "prediction_snapshots", [
        {"prediction_id": r, "restaurant_id": r, "snapshot_date": dt.datetime(2024, 5, 1), "ml_predicted_segment": "Rising" if r % 3 else "Stable"}
        for r in range(1, 61)])
    of = {r: {d for s, d in visits if s == r} for r in range(1, 61)}
    expected = set()
    for r in (r for r in of if r % 3):
        found = sorted((-len(of[r] & of[p]) / len(of[r] | of[p]), -len(of[r] & of[p]), p) for p in of if p != r and of[r] & of[p])
        expected |= {(r, i + 1, p, -shared, -overlap) for i, (overlap, shared, p) in enumerate(found[:4])}
    for many in (0, 8, 1000):
        assert {tuple(row) for row in promotion.cross_promotion(snapshots, bookings, diners, 4, many).collect()} == expected
