"""Text expressions: slugs, title case, tag lookups, name similarity and literal-list parsing."""

from __future__ import annotations

import ast
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partnerlens.functions.parsing import strip_space

# Python code of this module runs inside Spark tasks; ship it with the task so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def slug_from_link(col: Column | str = "link") -> Column:
    """Slug of a booking-site link: trimmed, the text after the last '/', then before the first '?'."""
    last = F.substring_index(strip_space(col), "/", -1)
    return F.substring_index(last, "?", 1)


def slug_from_path(col: Column | str = "page_path") -> Column:
    """Slug named by a page path: after the first 'restaurants/', up to the next '/' or '?'; null without it."""
    c = _c(col)
    after = F.substring(c, F.instr(c, "restaurants/") + F.lit(len("restaurants/")), F.lit(1 << 30))
    return F.when(F.instr(c, "restaurants/") > 0, F.regexp_extract(after, r"^([^/?]*)", 1))


def python_title(col: Column | str) -> Column:
    """Title case as Python's ``str.title``: a letter after a non-letter is upper-cased, the rest lower-cased.

    Spark's ``initcap`` starts words only after spaces, so a space is inserted after every non-letter (with
    a marker), ``initcap`` applied, and the inserted pairs removed again.
    """
    marked = F.regexp_replace(F.lower(_c(col)), r"([^\p{L}])", "$1\u0001 ")
    return F.regexp_replace(F.initcap(marked), "\u0001 ", "")


def popular_zone(places: Column | str = "places") -> Column:
    """Zone name of the first comma-separated place item containing 'popularzone:', title-cased; else null."""
    items = F.split(_c(places), ",")
    first = F.get(F.filter(items, lambda x: x.contains("popularzone:")), 0)
    value = F.regexp_extract(first, r"^[^:]*:([^:]*)", 1)
    return F.when(first.isNotNull(), python_title(strip_space(value)))


def sorted_tokens(col: Column | str) -> Column:
    """Words split on white space, sorted and joined by one space."""
    words = F.filter(F.split(_c(col), r"\s+"), lambda w: w != "")
    return F.array_join(F.array_sort(words), " ")


def _ratio(a: Column, b: Column) -> Column:
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * (F.lit(1.0) - F.levenshtein(a, b) / longest))


def similarity_forms(col: Column | str) -> Column:
    """The three lower-cased forms compared by ``name_similarity``: plain, token-sorted and space-free."""
    low = F.lower(_c(col))
    return F.struct(low.alias("plain"), sorted_tokens(low).alias("sorted"),
                    F.regexp_replace(low, r"\s", "").alias("compact"))


def name_similarity(a: Column | str, b: Column | str) -> Column:
    """Similarity 0-100 of two names: the best edit-distance ratio of the plain, token-sorted and
    space-free lower-cased forms."""
    la, lb = F.lower(_c(a)), F.lower(_c(b))
    return F.greatest(
        _ratio(la, lb),
        _ratio(sorted_tokens(la), sorted_tokens(lb)),
        _ratio(F.regexp_replace(la, r"\s", ""), F.regexp_replace(lb, r"\s", "")),
    )


RECORD_LIST = T.ArrayType(T.StructType([
    T.StructField("url", T.StringType(), True),
    T.StructField("text", T.StringType(), True),
]), True)


def _literal_records(cell):
    if cell is None:
        return None
    try:
        value = ast.literal_eval(cell)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    if not isinstance(value, (list, tuple)):
        return None
    out = []
    for item in value:
        if not isinstance(item, dict):
            return None
        url, text = item.get("url"), item.get("text")
        out.append({"url": url if isinstance(url, str) else None, "text": text if isinstance(text, str) else None})
    return out


@F.pandas_udf(RECORD_LIST)
def literal_records(cells: pd.Series) -> pd.Series:
    """Parse a Python-literal list of records into (url, text) structs; null when the cell is unreadable.

    The search dumps are Python reprs (single quotes, None/True/False, \\x escapes), which a JSON reader
    rejects, so each cell goes through the standard literal evaluator in Arrow batches.
    """
    return cells.map(_literal_records)
