"""Line deduplication over overlapping windows of three lines, and of one or two long ones.

Consecutive lines are hashed together: any three, and one or two that alone hold over 50 words. A window seen earlier
in the corpus (by document id, then line) marks its lines for removal, and the marked lines of a document merge into
runs. A single short line stays, so headings and short phrases survive; repeated passages go except for their first
occurrence, however few lines they stand on. Everything is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3
#: Fewer lines than ``WINDOW`` count as a passage of their own if they hold more words than this.
PASSAGE_WORDS = 50


def _windows(documents: DataFrame) -> DataFrame:
    """Rows (id, version, line, width, h1, h2), one per window. ``version`` tells apart different texts under one id."""
    lines = (documents.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"),
                              F.split("text", "\n", -1).alias("lines"))
             .withColumn("words", F.transform("lines", lambda x: F.regexp_count(x, F.lit(r"\S+")))))

    def window(i: Column, width: int) -> Column:
        # parts beyond the last line are null, and so is ``full`` then
        parts = [F.get(F.col("lines"), i + k) for k in range(width)]
        words = sum((F.get(F.col("words"), i + k) for k in range(1, width)), F.get(F.col("words"), i))
        full = F.trim(F.concat(*parts)) != "" if width == WINDOW else words > PASSAGE_WORDS
        # two 64-bit hashes: with one, a corpus of 10^11 windows would hold false repeats
        return F.struct(i.alias("line"), F.lit(width).alias("width"), F.xxhash64(*parts).alias("h1"),
                        F.xxhash64(F.lit(1), *parts).alias("h2"), full.alias("full"))

    starts = F.sequence(F.lit(0), F.size("lines") - 1)
    each = F.transform(starts, lambda i: F.array(*[window(i, width) for width in range(1, WINDOW + 1)]))
    return (lines.select("id", "version", F.explode(F.filter(F.flatten(each), lambda w: w["full"])).alias("w"))
            .select("id", "version", "w.line", "w.width", "w.h1", "w.h2"))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Rows (id, version, removed): the sorted line numbers of a text that repeat an earlier window."""
    windows = _windows(documents)
    place = F.struct("id", "version", "line")
    firsts = (windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last"))
              .where("first < last").select("h1", "h2", "first"))
    later = windows.join(firsts, ["h1", "h2"]).where(place > F.col("first"))
    # a window that overlaps its own first occurrence only gives up the lines beyond it
    same = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("version") == F.col("first.version"))
    start = F.when(same, F.greatest("line", F.col("first.line") + F.col("width"))).otherwise(F.col("line"))
    return (later.select("id", "version", F.explode(F.sequence(start, F.col("line") + F.col("width") - 1)).alias("at"))
            .groupBy("id", "version").agg(F.array_sort(F.collect_set("at")).alias("removed")))


def dedup_lines(documents: DataFrame) -> DataFrame:
    """All columns of ``documents`` as struct ``row``, with ``text`` cleaned, ``n_lines`` and ``n_removed``.

    Every line that goes stands somewhere earlier. Null and empty texts stay as they are, and so do texts under three
    lines of at most 50 words; blank windows never count as repeats. Rows that repeat both id and text count as one
    document and get the same result, so the repeats themselves stay. Null ids sort first.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("key"),
                            F.xxhash64("text").alias("key_version"))
    joined = rows.join(repeated_lines(documents),
                       F.col("key").eqNullSafe(F.col("id")) & (F.col("key_version") == F.col("version")), "left")
    lines = F.split("row.text", "\n", -1)
    # kept lines are the gaps between removed ones: with bounds -1 and n around them, each gap is one slice
    before = F.concat(F.array(F.lit(-1)), "removed")
    after = F.concat("removed", F.array(F.size("lines")))
    gaps = F.filter(F.arrays_zip(before.alias("a"), after.alias("b")), lambda g: g["b"] - g["a"] > 1)
    kept = F.flatten(F.transform(gaps, lambda g: F.slice("lines", g["a"] + 2, g["b"] - g["a"] - 1)))
    return (joined.select("row", "removed", lines.alias("lines"))
            .select("row", F.when(F.col("removed").isNull(), F.col("row.text"))
                    .otherwise(F.array_join(kept, "\n")).alias("text"),
                    F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
                    F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).alias("n_removed")))
