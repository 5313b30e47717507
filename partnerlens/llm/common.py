"""Helpers shared by the text operators: table scans, per-text Python functions and bounded training samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Texts turned into Python objects at a time; the rest of an Arrow batch stays in its compact form.
SLICE = 500


def read_corpus(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One corpus table of a folder, through Spark's reader so any storage Spark knows will do."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def per_text(setup: Callable[[], Callable[[list], list]], returns: str) -> Callable[..., Column]:
    """A column function that maps lists of values to lists of results.

    ``setup`` runs once per task and returns the mapping, so tries, automata and models are built once. The column
    is marked non-deterministic, which keeps the optimizer from evaluating it a second time in a pushed-down filter.
    """
    spark_type = T.StructType.fromDDL(f"v {returns}")["v"].dataType
    arrow_type = to_arrow_type(spark_type)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = setup()
        for batch in batches:
            parts = [pa.array(apply(batch.slice(i, SLICE).to_pylist()), arrow_type)
                     for i in range(0, len(batch), SLICE)]
            yield pa.concat_arrays(parts) if parts else pa.array([], arrow_type)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, spark_type).asNondeterministic()


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold never used for learning: crc32 of the id as text. Null ids do not."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, folds: int, fold: int,
                    rows_per_class: dict[int, int]) -> DataFrame:
    """Texts and labels (columns ``doc_id, text, y``) to learn from: a bounded sample outside the held-out fold.

    At most ``rows_per_class[y]`` ids of each class are taken, in the order of a hash of the id, so the sample does
    not depend on partitioning. An id labelled both ways is left out. The ids, bounded by that parameter, are
    broadcast, and documents are filtered where they are read.
    """
    agreed = (labels.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("y"))
              .where(F.col("id").isNotNull() & F.col("y").isin(0, 1) & ~held_out(F.col("id"), folds, fold))
              .groupBy("id").agg(F.min("y").alias("y"), F.max("y").alias("__max")).where("y = __max"))
    parts = [agreed.where(F.col("y") == y).orderBy(F.xxhash64("id"), "id").limit(n).select("id", "y")
             for y, n in rows_per_class.items()]
    ids = parts[0]
    for part in parts[1:]:
        ids = ids.unionAll(part)
    return (documents.select("doc_id", "text")
            .join(F.broadcast(ids), F.col("doc_id") == F.col("id")).select("doc_id", "text", "y"))


def _word_table(kept: bytes) -> bytes:
    """A byte table that lower-cases A-Z, keeps the given ASCII bytes and all non-ASCII ones, and blanks the rest."""
    return bytes(b if b >= 128 or b in kept else 32 for b in bytes(range(256)).lower())


LETTERS = b"abcdefghijklmnopqrstuvwxyz"
WORDS_OF_LETTERS = _word_table(LETTERS)
WORDS_OF_LETTERS_AND_DIGITS = _word_table(LETTERS + b"0123456789")


def word_bytes(text: bytes | None, table: bytes = WORDS_OF_LETTERS_AND_DIGITS) -> list[bytes]:
    """The words of a text in UTF-8: longest runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(table).split() if text else []
