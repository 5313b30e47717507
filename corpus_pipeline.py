"""Cleans a document corpus for language-model training and encodes it, one stage after another.

Each stage takes (spark, docs, tables_folder), works on all that the stage before kept, and returns a DataFrame with
the columns of ``docs``; the last returns token ids. ``run`` writes every stage as Parquet in the shared work folder and
reads it back, so a lost executor repeats part of one stage at most. Stages cope with null and empty texts, repeated
rows, empty tables and any further columns, which pass through unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlens.llm import decontamination, line_dedup, pieces, quality, simhash
from partnerlens.llm.common import read_corpus
from partnerlens.session import cut_lineage

#: Least quality score a document needs to stay.
LEAST_QUALITY = 0.7


def keep_good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Without labelled bad examples all stay."""
    model = quality.train_quality(docs, read_corpus(spark, base, "labels"))
    return docs.where(quality.quality_score(F.col("text"), model) >= LEAST_QUALITY)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take passages out of a text that stand earlier in the corpus; ``n_chars`` follows the text.

    Documents of which nothing is left go, as all they say stands elsewhere.
    """
    cleaned = line_dedup.dedup_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(row.alias("row")).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest id."""
    numbered = cut_lineage(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")),
                           "near-duplicates")
    groups = simhash.near_duplicates(numbered.select("row", "doc.doc_id", "doc.text"))
    return numbered.join(groups.where("row = first_row").select("row"), "row", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that contain a benchmark item, up to a few edits."""
    found = decontamination.items_found(F.col("text"), read_corpus(spark, base, "benchmark"))
    return docs.where(F.size(found) == 0)


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document (doc_id, n_tokens, ids), with the model in the folder ``$TOKENIZER_DIR``."""
    model = pieces.read_model(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    tokens = docs.select("doc_id", pieces.encode_pieces(F.col("text"), model).alias("tokens"))
    return tokens.select("doc_id", F.size("tokens.ids").cast("long").alias("n_tokens"), "tokens.ids")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_corpus(spark, base, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, base), "corpus")
    return docs
