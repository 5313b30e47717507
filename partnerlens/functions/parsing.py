"""Lenient readers for hand-typed and exported text values, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_EDGE_SPACE = r"^\s+|\s+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (Spark's ``trim`` removes only spaces)."""
    return F.regexp_replace(_c(col), _EDGE_SPACE, "")


def read_number(col: Column | str) -> Column:
    """The text read as a double when it is a plain decimal number (surrounding white space allowed), else null.

    The pattern check comes first because a bare cast also accepts forms such as ``5d`` or ``NaN``.
    """
    text = strip_space(col)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def revenue_cents(col: Column | str = "revenue") -> Column:
    """Revenue text in cents as a number; null, empty or unreadable text counts as 0."""
    return F.coalesce(read_number(col), F.lit(0.0))


def revenue_readable(col: Column | str = "revenue") -> Column:
    return read_number(col).isNotNull()


def whole_number_id(col: Column | str) -> Column:
    """A text key read as a whole number ('1207', ' 1207', '1207.0'), else null."""
    text = strip_space(col)
    dec = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("decimal(38,6)"))
    return F.when(dec == F.floor(dec), dec.try_cast("bigint"))


def strict_count(col: Column | str) -> Column:
    """Hand-typed count, strict reading: commas removed; any k/K means thousands; sign kept; junk gives 0."""
    text = F.regexp_replace(_c(col), ",", "")
    value = F.when(text.rlike("[kK]"), read_number(F.regexp_replace(text, "[kK]", "")) * F.lit(1000.0)) \
        .otherwise(read_number(text))
    return F.coalesce(value, F.lit(0.0))


def loose_count(col: Column | str) -> Column:
    """Hand-typed count, loose reading: an m anywhere means millions, else a k thousands, keeping only digits
    and dots (so the sign and currency symbols are lost); an empty or unreadable result gives 0."""
    text = F.lower(F.regexp_replace(_c(col), ",", ""))
    digits = F.regexp_replace(text, "[^0-9.]", "")
    factor = F.when(text.contains("m"), F.lit(1_000_000.0)).when(text.contains("k"), F.lit(1000.0)) \
        .otherwise(F.lit(1.0))
    return F.coalesce(read_number(digits) * factor, F.lit(0.0))


def normalized_status(col: Column | str = "status") -> Column:
    """Status trimmed and lower-cased, with the British spelling folded into 'canceled'."""
    s = F.lower(strip_space(col))
    return F.when(s == "cancelled", F.lit("canceled")).otherwise(s)


def is_cancelled(col: Column | str = "status") -> Column:
    return F.coalesce(normalized_status(col) == "canceled", F.lit(False))


def parse_review_date(col: Column | str = "review_date") -> Column:
    """Review date in the ISO forms only (date, 'date time' or 'dateTtime'); anything else is null."""
    text = strip_space(col)
    return (F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
            .when(text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))
            .when(text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss")))
            ).cast("timestamp_ntz")
