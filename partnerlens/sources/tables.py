"""Declared schemas of the raw exports and scans that read them without schema inference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _I, _S, _D, _B = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "bookings": _schema(
        ("id", _L), ("restaurant_id", _L), ("revenue", _S), ("adult", _I), ("kids", _I), ("no_show", _B),
        ("is_temporary", _B), ("date", _TS), ("created_at", _TS), ("active", _B), ("for_locking_system", _B),
        ("ack", _B), ("arrived", _B), ("is_valid_reservation", _B), ("channel", _I), ("start_time", _S),
        ("end_time", _S), ("old_reservation_id", _L), ("new_reservation_id", _L), ("status", _S),
        ("payment_flags", T.ArrayType(_B, True)), ("src_order", _L),
    ),
    "listings": _schema(("restaurant_id", _L), ("name", _S), ("days_in_advance", _D)),
    "tags": _schema(
        ("restaurant_id", _L), ("primary_cuisine", _S), ("secondary_cuisines", _S), ("primary_dining_style", _S),
        ("secondary_dining_styles", _S), ("facilities", _S), ("primary_place", _S), ("places", _S),
        ("hashtags", _S), ("src_order", _L),
    ),
    "ratings": _schema(("restaurant_id", _L), ("weighted_rating_score", _D)),
    "partner_catalog": _schema(
        ("id", _L), ("link", _S), ("name_en", _S), ("name_th", _S), ("primary_location", _S), ("src_order", _L),
    ),
    "posts": _schema(
        ("post_id", _L), ("restaurant_code", _S), ("kol_id", _S), ("views", _S), ("likes", _S), ("comments", _S),
        ("price", _S),
    ),
    "page_views": _schema(
        ("page_path", _S), ("screen_page_views", _L), ("purchase_revenue", _D), ("view_date", _TS),
    ),
    "reviews": _schema(("review_id", _L), ("restaurant_id", _L), ("text_snippet", _S), ("review_date", _S)),
    "videos": _schema(
        ("video_id", _L), ("input", _S), ("play_count", _L), ("digg_count", _L), ("share_count", _L),
    ),
    "search_results": _schema(("result_id", _L), ("site", _S), ("search_query", _S), ("organic_results", _S)),
    "map_ratings": _schema(
        ("restaurant_id", _L), ("scraped_rating", _D), ("scraped_review_count", _L), ("scraped_at", _TS),
        ("src_order", _L),
    ),
    "lexicon": _schema(("token", _S), ("valence", _D)),
    "booking_diners": _schema(("booking_id", _L), ("diner_id", _L)),
    "review_stars": _schema(("review_id", _L), ("stars", _I)),
    "prediction_snapshots": _schema(
        ("prediction_id", _L), ("snapshot_date", _TS), ("restaurant_id", _L), ("target_label", _S),
        ("ml_predicted_segment", _S), ("prob_declining", _D), ("prob_stable", _D), ("prob_rising", _D),
        ("prob_hidden_gem", _D), ("ml_priority_score", _D),
    ),
}

#: Scrapes that a marketplace may not have.
OPTIONAL_TABLES = frozenset({"map_ratings", "videos", "search_results", "reviews"})

# Text columns that tag rows fill with 'Unknown'.
TAG_TEXT_COLUMNS = ("primary_cuisine", "secondary_cuisines", "primary_dining_style", "secondary_dining_styles",
                    "facilities", "primary_place", "places", "hashtags")


#: Cells that stand for a missing value in CSV exports, besides empty ones.
MISSING_CELLS = ("N/A", "NA", "n/a", "nan", "NaN", "null", "NULL", "None", "#N/A")


def _typed_cell(field: T.StructField) -> Column:
    """A text cell as its declared type; null where it is missing or cannot be read. Lists are JSON or Python text."""
    cell = F.when(~F.col(field.name).isin("", *MISSING_CELLS), F.col(field.name))
    if isinstance(field.dataType, T.ArrayType):
        cell = F.from_json(F.regexp_replace(F.lower(cell), "none", "null"), field.dataType)
    elif not isinstance(field.dataType, T.StringType):
        cell = cell.try_cast(field.dataType)
    return cell.alias(field.name)


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    return f"{base.rstrip('/')}/{name}.{fmt}"


def _exists(spark: SparkSession, path: str) -> bool:
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one raw export with its declared schema.

    An absent optional table reads as an empty one, so every job runs without it and keeps its columns. Only absence is
    tolerated: a table that exists but cannot be read still fails the job.

    Parquet is the default. CSV exports are read headered, with quoted fields, every column as text, and
    then cast leniently to the declared types (``try_cast``), so one bad cell never fails the scan.
    """
    schema = SCHEMAS[name]
    path = table_path(base, name, fmt)
    if name in OPTIONAL_TABLES and not _exists(spark, path):
        return empty_table(spark, name)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
        raw = (spark.read.schema(text_schema)
               .option("header", True).option("escape", '"').option("multiLine", True)
               .option("nullValue", "").csv(path))
        return raw.select(*map(_typed_cell, schema.fields))
    raise ValueError(f"unsupported format {fmt}")


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])
