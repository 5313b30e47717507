"""Bookings of the coming month per restaurant, with the same forecast made for past months to test it.

Restaurants are classed by how many bookings they had of late. The forecast is the restaurant's recent level times the
median growth that its class showed over the twelve months before, which suits counts that are mostly small and sometimes
huge. A forecast for a month rests on earlier months alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlens.operators.bookings import kept_bookings
from partnerlens.session import cut_lineage

#: Months tested before the coming one, months that a level looks back, and months that growth is learned from.
TESTED, RECENT, YEAR = 3, 3, 12


def booking_levels(bookings: DataFrame) -> DataFrame:
    """Per restaurant and target month what was booked in it and before it: target, actual, recent, level, activity.

    Months are numbered 12 * year + month. Restaurants appear from the month after their first booking.
    """
    rows = kept_bookings(bookings, ["restaurant_id", "date"]).where("restaurant_id IS NOT NULL AND date IS NOT NULL")
    monthly = rows.groupBy("restaurant_id", (F.year("date") * 12 + F.month("date")).alias("month")).agg(F.count(F.lit(1)).alias("n"))
    per = cut_lineage(monthly.groupBy("restaurant_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("by_month"),
                                                           F.min("month").alias("first"), F.max("month").alias("last")), "forecast")
    coming = F.broadcast(per.agg((F.max("last") + 1).alias("coming")))
    start = F.greatest(F.col("first") + 1, F.col("coming") - TESTED - YEAR)
    each = per.crossJoin(coming).select("restaurant_id", "by_month", "coming", F.explode(F.sequence(start, "coming")).alias("target"))

    def booked(months_before: int) -> F.Column:
        return F.coalesce(F.try_element_at("by_month", F.col("target") - months_before), F.lit(0))

    recent = sum((booked(k) for k in range(2, RECENT + 1)), booked(1))
    year = sum((booked(k) for k in range(2, YEAR + 1)), booked(1))
    known = each.select("restaurant_id", "coming", "target", booked(0).alias("actual"), recent.alias("recent"),
                        ((recent / RECENT + year / YEAR) / 2).alias("level"))
    return known.withColumn("activity", F.floor(2 * F.log2(1 + 2 * YEAR * F.col("level"))).cast("int"))


def forecast_bookings(bookings: DataFrame) -> DataFrame:
    """Forecast, plain baseline (mean of the last three months) and actual bookings for the last three months and the
    coming one: restaurant_id, month, forecast, baseline, actual."""
    levels = cut_lineage(booking_levels(bookings), "forecast")
    seen = levels.where("level > 0 AND target < coming").select(
        "activity", F.round(F.col("actual") / F.col("level"), 2).alias("growth"), "coming", "target")
    later = F.sequence(F.greatest(F.col("target") + 1, F.col("coming") - TESTED), F.least(F.col("coming"), F.col("target") + YEAR))
    learned = seen.select("activity", "growth", F.explode(later).alias("target")).groupBy("target", "activity").agg(
        F.percentile("growth", F.lit(0.5)).alias("growth"))  # rounded, so few distinct values
    wanted = levels.where(F.col("target") >= F.col("coming") - TESTED).join(learned, ["target", "activity"], "left")
    return wanted.select(
        "restaurant_id", F.make_date(F.floor((F.col("target") - 1) / 12).cast("int"), ((F.col("target") - 1) % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        F.when(F.col("level") == 0, 0.0).otherwise(F.col("level") * F.coalesce("growth", F.lit(1.0))).alias("forecast"),
        (F.col("recent") / RECENT).alias("baseline"),
        F.when(F.col("target") < F.col("coming"), F.col("actual")).alias("actual"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Mean absolute error of forecast and baseline per tested month."""
    return forecasts.where("actual IS NOT NULL").groupBy("month").agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error"),
        F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_error"))
