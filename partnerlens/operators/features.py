"""Model features and rule labels: region and cuisine codes, review activity gaps, quantile labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlens import config as C
from partnerlens.functions.stats import approx_quantile
from partnerlens.operators.ranking import exact_quantiles


def _rules_expr(text: F.Column, rules, default: int) -> F.Column:
    expr = None
    for code, needles in rules:
        hit = None
        for n in needles:
            h = text.contains(n)
            hit = h if hit is None else (hit | h)
        expr = F.when(hit, F.lit(code)) if expr is None else expr.when(hit, F.lit(code))
    return expr.otherwise(F.lit(default)).cast("int")


def region_code(places: F.Column) -> F.Column:
    """Region code 0-9 of place tags by the ordered substring rules."""
    p = F.lower(places)
    blank = p.isNull() | p.isin(*C.REGION_BLANK_VALUES)
    return F.when(blank, F.lit(C.REGION_UNKNOWN)).otherwise(_rules_expr(p, C.REGION_RULES, C.REGION_OTHER)).cast("int")


def cuisine_code(primary: F.Column, secondary: F.Column) -> F.Column:
    """Cuisine code 0-7 of 'primary secondary' (a null part reads 'nan') by the ordered substring rules."""
    t = F.lower(F.concat_ws(" ", F.coalesce(primary, F.lit("nan")), F.coalesce(secondary, F.lit("nan"))))
    return _rules_expr(t, C.CUISINE_RULES, C.CUISINE_OTHER)


def encode_categories(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "region_encoded": region_code(F.col("places")),
        "cuisine_encoded": cuisine_code(F.col("primary_cuisine"), F.col("secondary_cuisines")),
    })


def decode_map(mapping: dict[int, str]) -> F.Column:
    return F.create_map(*[x for k, v in sorted(mapping.items()) for x in (F.lit(k), F.lit(v))])


def region_name(code: F.Column) -> F.Column:
    return F.coalesce(F.try_element_at(decode_map(C.REGION_NAMES), code), F.lit("Unknown"))


def cuisine_name(code: F.Column) -> F.Column:
    return F.coalesce(F.try_element_at(decode_map(C.CUISINE_NAMES), code), F.lit("Other"))


def one_hot(df: DataFrame, region_levels: int = 9, cuisine_levels: int = 7) -> DataFrame:
    """0/1 indicator columns of the region and cuisine codes, without the lowest level (0)."""
    cols = {f"region_{i}": (F.col("region_encoded") == i).cast("int") for i in range(1, region_levels + 1)}
    cols.update({f"cuisine_{i}": (F.col("cuisine_encoded") == i).cast("int") for i in range(1, cuisine_levels + 1)})
    return df.withColumns(cols)


def opportunity_gap(df: DataFrame) -> DataFrame:
    """Gap between recent reviews and booking activity, and that gap weighted by revenue per booking."""
    d = F.when(F.col("days_in_advance") == 0, F.lit(1.0)).otherwise(F.col("days_in_advance"))
    gap = F.col("reviews_l30d") - (F.col("total_bookings") / d) * F.lit(30.0) * F.lit(0.05)
    return df.withColumn("internal_opportunity_gap", gap).withColumn(
        "weighted_opportunity_gap", F.col("internal_opportunity_gap") * F.col("avg_revenue_per_booking"))


THRESHOLD_COLUMNS = ("internal_p25", "internal_p40", "internal_p50", "internal_p60", "no_show_p75",
                     "revenue_per_booking_p25", "external_p75")


def label_thresholds(df: DataFrame, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """The seven population quantiles behind the segment labels, as one row.

    Exact quantiles interpolate and are computed by a distributed rank (``exact_quantiles``); the
    approximate variant returns sketch values with bounded rank error from one aggregate pass.
    """
    pos = F.when(F.col("composite_external_rating") > 0, F.col("composite_external_rating"))
    wanted = {"internal_p25": ("internal", 0.25), "internal_p40": ("internal", 0.40),
              "internal_p50": ("internal", 0.50), "internal_p60": ("internal", 0.60),
              "no_show_p75": ("no_show", 0.75), "revenue_per_booking_p25": ("revenue_per_booking", 0.25),
              "external_p75": ("external", 0.75)}
    columns = {"internal": F.col("internal_score"), "no_show": F.col("no_show_rate"),
               "revenue_per_booking": F.col("avg_revenue_per_booking"), "external": pos}
    if approximate:
        row = df.agg(*[approx_quantile(columns[k], p, accuracy).cast("double").alias(out)
                       for out, (k, p) in wanted.items()])
    else:
        row = exact_quantiles(df, columns, wanted)
    row = row.withColumn("external_p75", F.coalesce(F.col("external_p75"), F.lit(999.0)))
    return row.select(*[F.col(c).cast("double").alias(c) for c in THRESHOLD_COLUMNS])


def _holds(c: F.Column) -> F.Column:
    return F.coalesce(c, F.lit(False))


def segment_labels(df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Rule label from the broadcast one-row thresholds; the first true rule wins, null comparisons fail."""
    j = df.crossJoin(F.broadcast(thresholds))
    s = F.col("internal_score")
    hidden = (F.col("composite_external_rating") > F.col("external_p75")) & (s < F.col("internal_p40"))
    declining = (s > F.col("internal_p60")) & (
        (F.col("no_show_rate") > F.col("no_show_p75"))
        | (F.col("avg_revenue_per_booking") < F.col("revenue_per_booking_p25")))
    rising = (s > F.col("internal_p25")) & (s < F.col("internal_p50")) & (F.col("booking_conversion_rate") > 0)
    label = (F.when(_holds(hidden), "Hidden Gem").when(_holds(declining), "Declining")
             .when(_holds(rising), "Rising").otherwise("Stable"))
    return j.withColumn("target_label", label).drop(*THRESHOLD_COLUMNS)


def winsorize(df: DataFrame, cols=C.WINSOR_COLUMNS, q: float = 0.95, caps: DataFrame | None = None,
              suffix: str = "_clipped") -> DataFrame:
    """Cap columns at their q-quantile (computed on ``df`` or given as a one-row ``caps`` table)."""
    if caps is None:
        caps = exact_quantiles(df, {c: F.col(c) for c in cols}, {f"{c}_cap": (c, q) for c in cols})
    j = df.crossJoin(F.broadcast(caps))
    return j.withColumns({
        f"{c}{suffix}": F.when(F.col(c) > F.col(f"{c}_cap"), F.col(f"{c}_cap")).otherwise(F.col(c)).cast("double")
        for c in cols})
