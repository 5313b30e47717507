"""Structured Streaming jobs over the raw exports: booking KPIs, daily traffic and review intake.

Every job reads a folder of Parquet files as a stream with a declared schema, keeps its progress in a
checkpoint folder, and writes results through ``foreachBatch`` into versioned tables (one complete
version per epoch, see ``state``), so a restart after a stop neither loses nor double-counts a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partnerlens.functions.parsing import parse_review_date, revenue_cents
from partnerlens.functions.text import slug_from_path
from partnerlens.operators.bookings import exclude_entities, first_by_key
from partnerlens.operators.web import catalog_slugs
from partnerlens.sources.tables import SCHEMAS
from partnerlens.streaming import state


def read_stream(spark: SparkSession, folder: str, table: str, glob: str | None = None,
                max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run(stream_writer, checkpoint: str) -> None:
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# ---- booking KPIs ----------------------------------------------------------------------------------------

KEPT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("restaurant_id", T.LongType()),
    T.StructField("revenue", T.DoubleType()), T.StructField("guests", T.LongType()),
    T.StructField("no_show", T.LongType()), T.StructField("temporary", T.LongType()),
    T.StructField("replaces", T.BooleanType()),
])
SUMS_SCHEMA = T.StructType([
    T.StructField("restaurant_id", T.LongType()), T.StructField("total_revenue", T.DoubleType()),
    T.StructField("total_bookings", T.LongType()), T.StructField("total_guests", T.LongType()),
    T.StructField("total_no_shows", T.LongType()), T.StructField("total_temporary_bookings", T.LongType()),
])
_METRICS = ["revenue", "guests", "no_show", "temporary"]


def _contributions(rows: DataFrame) -> DataFrame:
    both = F.col("adult").isNotNull() & F.col("kids").isNotNull()
    return rows.select(
        "id", "src_order", "restaurant_id", revenue_cents("revenue").alias("revenue"),
        F.when(both, F.col("adult") + F.col("kids")).otherwise(F.lit(0)).cast("bigint").alias("guests"),
        F.coalesce(F.col("no_show"), F.lit(False)).cast("bigint").alias("no_show"),
        F.coalesce(F.col("is_temporary"), F.lit(False)).cast("bigint").alias("temporary"))


def kept_booking_winners(stream: DataFrame) -> DataFrame:
    """Per booking id, the kept row (lowest src_order, earliest batch on ties) held in Spark's state store.

    Every row is tagged with its micro-batch time (``current_timestamp`` is fixed per batch and replayed
    unchanged after a restart). In update mode a batch emits only the ids it touched, with the winner and
    the first and latest batch in which the id appeared, so the work per batch follows the batch size.
    """
    tagged = _contributions(exclude_entities(stream)).withColumn("batch_time", F.current_timestamp())
    winner = F.min(F.struct("src_order", "batch_time", "restaurant_id", *_METRICS))
    return tagged.groupBy("id").agg(winner.alias("w"), F.min("batch_time").alias("first_seen"),
                                    F.max("batch_time").alias("last_seen"))


def apply_booking_winners(winners: DataFrame, epoch: int, root: str) -> None:
    """Fold one batch of touched booking ids into the per-restaurant sums, written as version ``epoch``.

    The ids whose winner arrived in this batch are written first, as version ``epoch`` of the winner log;
    that write is the only pass over the stream's stateful stage, and the sums are computed from it. An id
    already seen in an earlier batch (a lower src_order arrived late) takes back the earlier winner's
    contribution, read from older log versions, which are only scanned when such a replacement happens.
    """
    spark = winners.sparkSession
    kept_root, sums_root = f"{root}/kept", f"{root}/sums"
    if state.has_version(spark, sums_root, epoch):
        return
    arrived = winners.filter(F.col("w.batch_time") == F.col("last_seen")).select(
        "id", *[F.col(f"w.{c}").alias(c) for c in ["restaurant_id", *_METRICS]],
        (F.col("first_seen") < F.col("last_seen")).alias("replaces"))
    state.write_version(arrived, kept_root, epoch)
    changed = spark.read.schema(KEPT_SCHEMA).parquet(state.version_path(kept_root, epoch))
    deltas = changed.select("restaurant_id", *_METRICS, F.lit(1).cast("bigint").alias("bookings"))
    replaced = changed.filter("replaces").select("id")
    if not replaced.isEmpty():
        earlier = [v for v in state.complete_versions(spark, kept_root) if v < epoch]
        log = spark.read.schema(T.StructType(KEPT_SCHEMA.fields + [T.StructField("v", T.LongType())])) \
            .parquet(kept_root).filter(F.col("v").isin(earlier)).join(replaced, "id", "left_semi")
        previous = first_by_key(log, "id", [F.col("v").desc()])
        deltas = deltas.unionByName(previous.select(
            "restaurant_id", *[(-F.col(m)).alias(m) for m in _METRICS], F.lit(-1).cast("bigint").alias("bookings")))
    delta_sums = deltas.filter(F.col("restaurant_id").isNotNull()).groupBy("restaurant_id").agg(
        F.sum("revenue").alias("total_revenue"), F.sum("bookings").alias("total_bookings"),
        F.sum("guests").alias("total_guests"), F.sum("no_show").alias("total_no_shows"),
        F.sum("temporary").alias("total_temporary_bookings"))
    prev = state.read_latest(spark, sums_root, SUMS_SCHEMA)
    sums = prev.unionByName(delta_sums).groupBy("restaurant_id").agg(
        *[F.sum(c).alias(c) for c in SUMS_SCHEMA.fieldNames()[1:]])
    state.write_version(sums, sums_root, epoch)


def booking_kpis_from_sums(sums: DataFrame) -> DataFrame:
    kept = sums.filter(F.col("total_bookings") > 0)
    return kept.select(
        "restaurant_id", "total_revenue", "total_bookings", "total_guests", "total_no_shows",
        "total_temporary_bookings",
        F.try_divide("total_revenue", "total_bookings").alias("avg_revenue_per_booking"),
        F.try_divide("total_no_shows", "total_bookings").alias("no_show_rate"))


def run_booking_kpis_stream(spark: SparkSession, source: str, root: str, glob: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Process every booking file available under ``source`` and return the current per-restaurant KPIs.

    ``root`` holds the stream checkpoint (with the keyed state), the winner log and the sums; reusing it
    resumes where the last run stopped.
    """
    winners = kept_booking_winners(read_stream(spark, source, "bookings", glob, max_files))
    writer = winners.writeStream.outputMode("update").foreachBatch(
        lambda df, epoch: apply_booking_winners(df, epoch, root))
    _run(writer, f"{root}/checkpoint")
    return booking_kpis_from_sums(state.read_latest(spark, f"{root}/sums", SUMS_SCHEMA))


# ---- daily web traffic -----------------------------------------------------------------------------------

TRAFFIC_SCHEMA = T.StructType([
    T.StructField("restaurant_id", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("web_views", T.LongType()), T.StructField("web_revenue", T.DoubleType()),
])


def _traffic_batch(batch: DataFrame, epoch: int, root: str) -> None:
    """Add one batch's daily sums to the stored table. A batch replayed after a restart is already in it."""
    spark = batch.sparkSession
    if state.has_version(spark, root, epoch):
        return
    keys = ["restaurant_id", "day"]
    delta = batch.groupBy(*keys).agg(F.coalesce(F.sum("screen_page_views"), F.lit(0)).cast("bigint").alias("web_views"),
                                     F.coalesce(F.sum("purchase_revenue"), F.lit(0.0)).alias("web_revenue"))
    merged = state.read_latest(spark, root, TRAFFIC_SCHEMA).unionByName(delta).groupBy(*keys).agg(
        F.sum("web_views").alias("web_views"), F.sum("web_revenue").alias("web_revenue"))
    state.write_version(merged, root, epoch)


def run_page_traffic_stream(spark: SparkSession, source: str, catalog: DataFrame, root: str,
                            glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Daily views and purchase revenue per restaurant from the analytics feed read as a stream.

    The static slug lookup joins each micro-batch, whose daily sums are added to the stored ones, so rows count
    however late they arrive.
    """
    stream = read_stream(spark, source, "page_views", glob, max_files)
    hits = stream.withColumn("slug", slug_from_path("page_path")).filter(
        F.col("slug").isNotNull() & (F.col("slug") != "")).join(catalog_slugs(catalog), "slug")
    dated = hits.select("restaurant_id", F.to_date("view_date").alias("day"), "screen_page_views", "purchase_revenue")
    writer = dated.writeStream.foreachBatch(lambda df, epoch: _traffic_batch(df, epoch, f"{root}/daily"))
    _run(writer, f"{root}/checkpoint")
    return state.read_latest(spark, f"{root}/daily", TRAFFIC_SCHEMA)


# ---- review intake ---------------------------------------------------------------------------------------

INTAKE_SCHEMA = T.StructType([
    T.StructField("restaurant_id", T.LongType()), T.StructField("reviews", T.LongType()),
    T.StructField("dated_reviews", T.LongType()), T.StructField("text_reviews", T.LongType()),
    T.StructField("latest_review", T.TimestampNTZType()),
])


def _intake_batch(batch: DataFrame, epoch: int, root: str) -> None:
    spark = batch.sparkSession
    if state.has_version(spark, f"{root}/counts", epoch):
        return
    rows = batch.withColumn("parsed_date", parse_review_date("review_date"))
    reason = F.when(F.col("restaurant_id").isNull(), "null restaurant_id") \
        .when(F.col("parsed_date").isNull(), "unparsed review_date")
    bad = rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    bad.select("review_id", "restaurant_id", "text_snippet", "review_date", "reason") \
        .write.mode("overwrite").parquet(f"{root}/quarantine/epoch={epoch}")
    delta = rows.filter(F.col("restaurant_id").isNotNull()).groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("parsed_date").alias("dated_reviews"),
        F.count("text_snippet").alias("text_reviews"), F.max("parsed_date").alias("latest_review"))
    prev = state.read_latest(spark, f"{root}/counts", INTAKE_SCHEMA)
    merged = prev.unionByName(delta).groupBy("restaurant_id").agg(
        F.sum("reviews").alias("reviews"), F.sum("dated_reviews").alias("dated_reviews"),
        F.sum("text_reviews").alias("text_reviews"), F.max("latest_review").alias("latest_review"))
    state.write_version(merged, f"{root}/counts", epoch)


def run_review_intake_stream(spark: SparkSession, source: str, root: str, glob: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Per restaurant review counts and latest date from reviews read as a stream; unusable rows (null
    restaurant or unparseable date) go, with the reason, to ``root/quarantine``."""
    stream = read_stream(spark, source, "reviews", glob, max_files)
    writer = stream.writeStream.foreachBatch(lambda df, epoch: _intake_batch(df, epoch, root))
    _run(writer, f"{root}/checkpoint")
    return state.read_latest(spark, f"{root}/counts", INTAKE_SCHEMA)


def quarantined_reviews(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/quarantine")
