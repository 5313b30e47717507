"""Incremental maintenance: typed booking ingest, current booking state and the master upsert.

Stored tables are cut into buckets of neighbouring ids, and a batch rewrites only the buckets it touches (see ``state``).
A ledger of applied batch ids makes a rerun after a stop skip what was applied and apply the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partnerlens.functions.parsing import normalized_status
from partnerlens.operators.bookings import typed_bookings
from partnerlens.operators.entities import MASTER_COLUMNS, build_master
from partnerlens.session import cut_lineage
from partnerlens.sources.tables import SCHEMAS
from partnerlens.streaming import state


def ingest_bookings(bookings: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Write the typed booking table partitioned by reservation month and return (typed, report).

    The write replaces the target folder as a whole (one job, committed with ``_SUCCESS``), so a rerun
    after a stop leaves exactly one copy of every row. The report counts unreadable revenue cells.
    """
    typed = typed_bookings(bookings).withColumn("reservation_month", F.date_format("date", "yyyy-MM"))
    typed.write.mode("overwrite").partitionBy("reservation_month").parquet(target)
    spark = bookings.sparkSession
    stored = spark.read.parquet(target)
    report = stored.agg(F.count(F.lit(1)).alias("rows"),
                        F.count_if(~F.col("revenue_readable")).alias("unreadable_revenue_cells"))
    return stored.drop("reservation_month"), report


CURRENT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("restaurant_id", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("revenue", T.StringType()),
    T.StructField("date", T.TimestampNTZType()), T.StructField("old_reservation_id", T.LongType()),
    T.StructField("new_reservation_id", T.LongType()), T.StructField("latest_src_order", T.LongType()),
    T.StructField("rows_seen", T.LongType()),
])
#: Most buckets of a stored table, and how many neighbouring ids share one.
BUCKETS = 1024
BOOKINGS_PER_BUCKET = 1_000_000
RESTAURANTS_PER_BUCKET = 1_000
LEDGER_SCHEMA = T.StructType([T.StructField("batch_id", T.StringType()), T.StructField("version", T.LongType())])


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return state.read_latest(spark, f"{root}/ledger", LEDGER_SCHEMA)


def _applied(spark: SparkSession, root: str) -> dict[str, int]:
    return {r["batch_id"]: r["version"] for r in _ledger(spark, root).collect()}


def _next_version(spark: SparkSession, root: str, tables: tuple[str, ...]) -> int:
    """A version that no attempt has used, finished or not. Only the ledger makes a version count."""
    used = [v for t in ("ledger", *tables) if (v := state.latest_version(spark, f"{root}/{t}")) is not None]
    return max(used, default=-1) + 1


def _buckets(spark: SparkSession, root: str, table: str) -> dict[int, int]:
    """Valid buckets of a table as of the last batch in the ledger; what a stopped attempt left behind is not seen."""
    return state.valid_buckets(spark, f"{root}/{table}", state.latest_version(spark, f"{root}/ledger"))


def _commit(spark: SparkSession, root: str, batch_id: str, version: int) -> None:
    """Enter a batch in the ledger, which makes its version count."""
    ledger = _ledger(spark, root).unionByName(spark.createDataFrame([(batch_id, version)], LEDGER_SCHEMA))
    state.write_version(ledger, f"{root}/ledger", version)


def _touched_buckets(keys: DataFrame, bucket: F.Column) -> set[int]:
    """Buckets that hold any of the keys; never more than the table has."""
    return {r["bucket"] for r in keys.select(bucket.alias("bucket")).distinct().collect()}


def content_id(tables: dict[str, DataFrame]) -> str:
    """Identifies a delivery by its rows, wherever it lies and however it is partitioned."""
    parts = []
    for name, df in sorted(tables.items()):
        row = df.select(F.xxhash64(*df.columns).alias("h")).agg(
            F.count(F.lit(1)), F.bit_xor("h"), F.sum(F.pmod("h", F.lit(1_000_000_007)))).first()
        parts.append(":".join([name, *map(str, row)]))
    return "|".join(parts)


def merge_booking_batch(batch: DataFrame, batch_id: str, root: str) -> bool:
    """Upsert one batch of raw booking rows into the current state by booking id; the row with the
    highest src_order wins and rows_seen accumulates. Only the buckets that hold the batch's ids are read and
    rewritten. Returns False when the batch was already applied."""
    spark = batch.sparkSession
    if batch_id in _applied(spark, root):
        return False
    version = _next_version(spark, root, ("current",))
    row = F.struct("src_order", "restaurant_id", normalized_status("status").alias("status"), "revenue", "date",
                   "old_reservation_id", "new_reservation_id")
    delta = batch.groupBy("id").agg(F.max_by(row, F.col("src_order")).alias("r"), F.count(F.lit(1)).alias("n"))
    delta = delta.select("id", "r.restaurant_id", "r.status", "r.revenue", "r.date", "r.old_reservation_id",
                         "r.new_reservation_id", F.col("r.src_order").alias("latest_src_order"),
                         F.col("n").alias("rows_seen"))
    bucket = state.key_bucket(F.col("id"), BOOKINGS_PER_BUCKET, BUCKETS)
    touched, valid = _touched_buckets(batch, bucket), _buckets(spark, root, "current")
    both = state.read_buckets(spark, f"{root}/current", valid, CURRENT_SCHEMA, touched).unionByName(delta)
    best = F.struct("latest_src_order", "restaurant_id", "status", "revenue", "date", "old_reservation_id",
                    "new_reservation_id")
    merged = both.groupBy("id").agg(F.max_by(best, F.col("latest_src_order")).alias("r"),
                                    F.sum("rows_seen").alias("rows_seen"))
    merged = merged.select("id", "r.restaurant_id", "r.status", "r.revenue", "r.date", "r.old_reservation_id",
                           "r.new_reservation_id", "r.latest_src_order", "rows_seen")
    state.write_buckets(merged.withColumn("bucket", bucket), f"{root}/current", version, valid, touched)
    _commit(spark, root, batch_id, version)
    return True


def current_bookings(spark: SparkSession, root: str) -> DataFrame:
    """The stored current state with edit detection: a canceled booking whose successor id exists."""
    cur = state.read_buckets(spark, f"{root}/current", _buckets(spark, root, "current"), CURRENT_SCHEMA)
    ids = cur.select(F.col("id").alias("__succ"))
    linked = cur.filter((F.col("status") == "canceled") & F.col("new_reservation_id").isNotNull()) \
        .select("id", "new_reservation_id").join(ids, F.col("new_reservation_id") == F.col("__succ"), "left_semi") \
        .select("id", F.lit(True).alias("is_edit"))
    out = cur.join(linked, "id", "left").withColumn("is_edit", F.coalesce("is_edit", F.lit(False)))
    return out.withColumn("successor_id", F.when(F.col("is_edit"), F.col("new_reservation_id"))).select(
        "id", "restaurant_id", "status", "revenue", "date", "old_reservation_id", "new_reservation_id",
        "latest_src_order", "rows_seen", "is_edit", "successor_id")


# ---- master upsert ---------------------------------------------------------------------------------------

MASTER_INPUTS = ("bookings", "listings", "tags", "ratings", "partner_catalog", "posts", "page_views")


def _stored_inputs(spark: SparkSession, root: str, applied: set[int]) -> dict[str, DataFrame]:
    """Raw rows of the given batches."""
    out = {}
    for name in MASTER_INPUTS:
        path = f"{root}/inputs/{name}"
        versions = [v for v in state.complete_versions(spark, path) if v in applied]
        out[name] = spark.read.parquet(path).filter(F.col("v").isin(versions)).select(*SCHEMAS[name].fieldNames()) \
            if versions else spark.createDataFrame([], SCHEMAS[name])
    return out


def _touched_ids(batch: dict[str, DataFrame], before: dict[str, DataFrame],
                 all_inputs: dict[str, DataFrame]) -> DataFrame:
    """Restaurants whose master row can change with this batch, those that lose a slug to another included."""
    from partnerlens.functions.parsing import whole_number_id
    from partnerlens.operators.web import catalog_slugs, path_totals
    from partnerlens.functions.text import slug_from_path

    ids = []
    b = batch.get("bookings")
    if b is not None:
        same_booking = all_inputs["bookings"].join(b.select("id"), "id", "left_semi").select("restaurant_id")
        ids += [b.select("restaurant_id"), same_booking]
    for dim in ("listings", "tags", "ratings"):
        if batch.get(dim) is not None:
            ids.append(batch[dim].select("restaurant_id"))
    if batch.get("partner_catalog") is not None:
        ids.append(batch["partner_catalog"].select(F.col("id").alias("restaurant_id")))
        ids += [catalog_slugs(c["partner_catalog"]).select("restaurant_id") for c in (before, all_inputs)]
    if batch.get("posts") is not None:
        ids.append(batch["posts"].select(whole_number_id("restaurant_code").alias("restaurant_id")))
    if batch.get("page_views") is not None:
        slugs = path_totals(batch["page_views"]).select(slug_from_path("page_path").alias("slug"))
        ids.append(slugs.join(catalog_slugs(all_inputs["partner_catalog"]), "slug").select("restaurant_id"))
    out = ids[0]
    for d in ids[1:]:
        out = out.unionByName(d)
    return out.filter(F.col("restaurant_id").isNotNull()).distinct()


def apply_master_batch(spark: SparkSession, batch: dict[str, DataFrame], batch_id: str, root: str) -> bool:
    """Merge one batch of raw rows (any subset of the seven inputs) into the stored master.

    The batch is appended to the stored inputs; master rows are recomputed only for the restaurants the
    batch touches (their facts filtered by a semi join) and replace those rows in the stored table, of which
    only the buckets of these restaurants are rewritten.
    Returns False when the batch was already applied.
    """
    applied = _applied(spark, root)
    if batch_id in applied:
        return False
    version = _next_version(spark, root, ("master", *(f"inputs/{name}" for name in MASTER_INPUTS)))
    for name, df in batch.items():
        state.write_version(df.select(*SCHEMAS[name].fieldNames()), f"{root}/inputs/{name}", version)
    inputs = _stored_inputs(spark, root, {*applied.values(), version})
    touched = cut_lineage(_touched_ids(batch, _stored_inputs(spark, root, set(applied.values())), inputs), "touched")
    from partnerlens.functions.parsing import whole_number_id
    from partnerlens.operators.web import catalog_slugs
    from partnerlens.functions.text import slug_from_path

    slugs = catalog_slugs(inputs["partner_catalog"]).join(touched, "restaurant_id", "left_semi")
    focused = {
        "bookings": inputs["bookings"].join(
            inputs["bookings"].join(touched, "restaurant_id", "left_semi").select("id").distinct(), "id", "left_semi"),
        "listings": inputs["listings"].join(touched, "restaurant_id", "left_semi"),
        "tags": inputs["tags"].join(touched, "restaurant_id", "left_semi"),
        "ratings": inputs["ratings"].join(touched, "restaurant_id", "left_semi"),
        "partner_catalog": inputs["partner_catalog"],
        "posts": inputs["posts"].withColumn("__rid", whole_number_id("restaurant_code"))
        .join(touched.withColumnRenamed("restaurant_id", "__rid"), "__rid", "left_semi").drop("__rid"),
        "page_views": inputs["page_views"].withColumn("slug", slug_from_path("page_path"))
        .join(slugs.select("slug"), "slug", "left_semi").drop("slug"),
    }
    fresh = build_master(*(focused[n] for n in MASTER_INPUTS)).join(touched, "restaurant_id", "left_semi")
    schema = fresh.select(*MASTER_COLUMNS).schema
    bucket = state.key_bucket(F.col("restaurant_id"), RESTAURANTS_PER_BUCKET, BUCKETS)
    buckets, valid = _touched_buckets(touched, bucket), _buckets(spark, root, "master")
    prev = state.read_buckets(spark, f"{root}/master", valid, schema, buckets)
    merged = prev.join(touched, "restaurant_id", "left_anti").unionByName(fresh.select(*MASTER_COLUMNS))
    state.write_buckets(merged.withColumn("bucket", bucket), f"{root}/master", version, valid, buckets)
    _commit(spark, root, batch_id, version)
    return True


def stored_master(spark: SparkSession, root: str) -> DataFrame:
    """The master as of the last applied batch."""
    no_rows = {name: spark.createDataFrame([], SCHEMAS[name]) for name in MASTER_INPUTS}
    schema = build_master(*no_rows.values()).select(*MASTER_COLUMNS).schema
    return state.read_buckets(spark, f"{root}/master", _buckets(spark, root, "master"), schema)
