"""Jobs over the corpus tables of a folder: each takes (spark, tables_folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlens.llm import (decontamination, divergence, lexical_search, licenses, line_dedup, mixing, pieces, quality,
                             secret_scan, simhash, spotsigs, toxicity, warc)
from partnerlens.llm.common import held_out, read_corpus

#: Score from which a document counts as good (quality) or toxic.
DECISION = 0.7


def license_scan(spark: SparkSession, base: str) -> DataFrame:
    """License names and notices in every document."""
    return licenses.summarise_licenses(licenses.scan_licenses(read_corpus(spark, base, "documents")))


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in every document, with those that only one source holds."""
    return secret_scan.summarise_secrets(secret_scan.scan_secrets(read_corpus(spark, base, "documents")))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside the held-out fold."""
    documents = read_corpus(spark, base, "documents")
    model = quality.train_quality(documents, read_corpus(spark, base, "labels"))
    return (documents.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"),
                             quality.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= DECISION).cast("int")))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items found in documents, allowing a few edits."""
    return decontamination.contaminated(read_corpus(spark, base, "documents"), read_corpus(spark, base, "benchmark"))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of every document, beside those of an edited version and of the next document."""
    return spotsigs.compare_with_next(read_corpus(spark, base, "documents"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fold."""
    documents = read_corpus(spark, base, "documents")
    model = toxicity.train_toxicity(documents, read_corpus(spark, base, "labels"))
    return (documents.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"),
                             toxicity.toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= DECISION).cast("int")))


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """Every page written to WARC archives and read back."""
    records = warc.read_archives(warc.write_archives(read_corpus(spark, base, "pages")), payloads=False)
    return records.select(F.expr("try_cast(record_id AS bigint)").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.expr("try_cast(refers_to AS bigint)").alias("refers_to"), "error")


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus."""
    cleaned = line_dedup.dedup_lines(read_corpus(spark, base, "documents"))
    return cleaned.select("row.doc_id", "text", "n_lines", "n_removed")


def piece_ids(spark: SparkSession, base: str, model: str | None = None) -> DataFrame:
    """Token counts and digests of every document's SentencePiece encoding and of the text it decodes to.

    ``model`` is the path of a BPE model, by default ``piece_bpe_32k.model`` in the folder ``$TOKENIZER_DIR``.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokens = pieces.encode_pieces(F.col("text"), pieces.read_model(spark, path))
    encoded = read_corpus(spark, base, "documents").select("doc_id", tokens.alias("tokens"))
    return encoded.select("doc_id", *[c.alias(n) for n, c in pieces.token_digests(F.col("tokens")).items()])


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its SimHash and the smallest id of its group of near-duplicates."""
    found = simhash.near_duplicates(read_corpus(spark, base, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def best_documents(spark: SparkSession, base: str) -> DataFrame:
    """The twenty best-scoring documents for each benchmark item."""
    return lexical_search.search(read_corpus(spark, base, "documents"), read_corpus(spark, base, "benchmark"), 20)


def source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of each language differ, and the words that set each apart."""
    return divergence.audit_sources(read_corpus(spark, base, "documents"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words a mix by source weights takes of every document."""
    return mixing.mix_sources(read_corpus(spark, base, "documents"))
