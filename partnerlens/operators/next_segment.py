"""The segment that each restaurant will probably have at the next monthly snapshot.

The model counts how restaurants moved between earlier snapshots. Restaurants are alike if they share the segment predicted
for them, their present label and whether bookings rise or fall. Few such moves say little, so each level of likeness leans
on the wider one before it, down to all restaurants. There are at most a few dozen kinds of restaurants, so everything
learned is a small table however many restaurants there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partnerlens import config as C
from partnerlens.functions.parsing import is_cancelled
from partnerlens.operators.bookings import exclude_entities
from partnerlens.operators.outcomes import near_snapshots, snapshot_rows
from partnerlens.session import cut_lineage

#: What makes restaurants alike, from the widest kind to the narrowest.
KIND = ("segment", "last", "trend")
#: Days compared with as many before them for the trend of bookings.
TREND_DAYS = 30
#: Weight of the wider kind, in moves.
PRIOR_MOVES = 10.0

PROBABILITIES = tuple("prob_" + name.lower().replace(" ", "_") for name in C.SEGMENTS)


def snapshot_kinds(snapshots: DataFrame, bookings: DataFrame) -> DataFrame:
    """Restaurants of every snapshot with their kind, their label, and their label in the following snapshot."""
    rows = cut_lineage(snapshot_rows(snapshots), "segments")
    # Repeated booking ids count once a day. Keeping one row of each id overall would let later rows change earlier days.
    daily = (exclude_entities(bookings).where(F.col("restaurant_id").isNotNull() & F.col("date").isNotNull() & ~is_cancelled("status"))
             .groupBy("restaurant_id", F.to_date("date").alias("day")).agg(F.count_distinct("id").alias("n")))
    recent = F.col("day") > F.date_sub("snapshot_date", TREND_DAYS)
    trends = (near_snapshots(daily, rows, 1 - 2 * TREND_DAYS, 0).groupBy("restaurant_id", "snapshot_date")
              .agg(F.signum(F.sum(F.when(recent, F.col("n")).otherwise(-F.col("n")))).cast("int").alias("trend")))
    by_day = Window.orderBy("snapshot_date")  # one row a snapshot
    days = rows.select("snapshot_date").distinct().select(
        "snapshot_date", F.lead("snapshot_date").over(by_day).alias("next_date"), (F.row_number().over(by_day) == 1).alias("first"))
    following = rows.select("restaurant_id", F.col("snapshot_date").alias("next_date"), F.col("target_label").alias("actual_label"))
    return (rows.join(days, "snapshot_date").join(following, ["restaurant_id", "next_date"], "left")
            .join(trends, ["restaurant_id", "snapshot_date"], "left")
            .select("restaurant_id", "snapshot_date", "next_date", "first", F.col("target_label").alias("last_label"), "actual_label",
                    F.coalesce("ml_predicted_segment", F.lit("")).alias("segment"), F.coalesce("target_label", F.lit("")).alias("last"),
                    F.coalesce("trend", F.lit(0)).alias("trend")))


def learned_moves(rows: DataFrame) -> DataFrame:
    """Probabilities of the next label for every kind and snapshot, from moves that were complete by that snapshot."""
    moves = rows.where(F.col("actual_label").isin(*C.SEGMENTS)).groupBy(*KIND, F.col("next_date").alias("snapshot_date")).agg(
        *[F.count_if(F.col("actual_label") == name).alias(p) for name, p in zip(C.SEGMENTS, PROBABILITIES)])
    every = rows.select(*KIND).distinct().crossJoin(rows.select("snapshot_date").distinct())  # a few dozen rows a snapshot
    so_far = Window.partitionBy(*KIND).orderBy("snapshot_date")
    counts = every.join(moves, [*KIND, "snapshot_date"], "left").select(
        *KIND, "snapshot_date", *[F.coalesce(F.sum(p).over(so_far), F.lit(0)).alias(p) for p in PROBABILITIES])
    shares: list[Column] = [F.lit(1.0 / len(PROBABILITIES))] * len(PROBABILITIES)
    for level in range(len(KIND) + 1):
        alike = Window.partitionBy("snapshot_date", *KIND[:level])
        seen = [F.sum(p).over(alike) for p in PROBABILITIES]
        total = sum(seen[1:], seen[0]) + PRIOR_MOVES
        shares = [(n + PRIOR_MOVES * share) / total for n, share in zip(seen, shares)]
    return counts.select(*KIND, "snapshot_date", *[share.alias(p) for p, share in zip(PROBABILITIES, shares)])


def predict_next_segments(snapshots: DataFrame, bookings: DataFrame) -> DataFrame:
    """Probabilities of each restaurant's next label, for every snapshot but the first.

    A snapshot's predictions use nothing dated after it. ``actual_label`` is what followed; null where that is not known.
    """
    rows = cut_lineage(snapshot_kinds(snapshots, bookings), "segments")
    chances = F.array(*PROBABILITIES)
    likeliest = F.element_at(F.array(*map(F.lit, C.SEGMENTS)), F.array_position(chances, F.array_max(chances)).cast("int"))
    return rows.where(~F.col("first")).join(learned_moves(rows), [*KIND, "snapshot_date"]).select(
        "restaurant_id", F.col("snapshot_date").alias("as_of"), "last_label", *PROBABILITIES,
        likeliest.alias("predicted_label"), "actual_label")


def prediction_quality(predictions: DataFrame) -> DataFrame:
    """Accuracy and macro F1 per tested snapshot, of the prediction and of expecting no change (``guess``)."""
    guesses = F.array(F.struct(F.lit("predicted_label").alias("guess"), F.col("predicted_label").alias("label")),
                      F.struct(F.lit("last_label").alias("guess"), F.col("last_label").alias("label")))
    judged = predictions.where("last_label IS NOT NULL AND actual_label IS NOT NULL").select("as_of", "actual_label", F.inline(guesses))
    counts = judged.groupBy("as_of", "guess", "actual_label", "label").agg(F.count(F.lit(1)).alias("n"))
    hit = F.col("actual_label") == F.col("label")
    of = F.col("of")
    per_label = counts.select("*", F.explode(F.array(*map(F.lit, C.SEGMENTS))).alias("of")).groupBy("as_of", "guess", "of").agg(
        F.sum(F.when(hit & (of == F.col("label")), F.col("n")).otherwise(0)).alias("hits"),
        F.sum(F.when(of == F.col("label"), F.col("n")).otherwise(0)).alias("guessed"),
        F.sum(F.when(of == F.col("actual_label"), F.col("n")).otherwise(0)).alias("real"))
    return per_label.groupBy("as_of", "guess").agg(
        F.sum("real").alias("restaurants"), F.try_divide(F.sum("hits"), F.sum("real")).alias("accuracy"),
        F.avg(F.try_divide(2 * F.col("hits"), F.col("guessed") + F.col("real"))).alias("macro_f1"))
