"""Ranked lexical search: the best-scoring documents of a corpus for each of many queries.

A score depends only on how often the query terms occur in a document and on its length class ``m``. Documents are
therefore cut down to the vocabulary of the queries, those with equal term counts and equal ``m`` form one class, each
class is scored once, and only the classes that rank are expanded to their documents.

Queries are taken in blocks of bounded text size, each against all documents, so neither the driver nor a task ever holds
more than a block of them. Null texts have no terms. A query without terms finds nothing. Repeated queries are ranked each
on its own, repeated documents count each; documents without an id come last among equals. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.llm.common import word_bytes
from partnerlens.session import cut_lineage, new_run_dir

#: Bytes of query text searched at a time. A longer query is a block of its own.
BLOCK_BYTES = 16_000_000
#: Scores computed at a time within a task.
SCORES_AT_ONCE = 2_000_000
LAST = 2 ** 63 - 1

TOP_SCHEMA = "item int, score long, first_doc long, class long"


def query_blocks(queries: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple]]:
    """(id, terms) of the queries in blocks of bounded size, read from the cluster piece by piece."""
    block, size = [], 0
    for row in queries.select("item_id", F.col("text").cast("binary").alias("text")).toLocalIterator():
        if block and size + len(row["text"] or b"") > block_bytes:
            yield block
            block, size = [], 0
        block.append((row["item_id"], word_bytes(row["text"])))
        size += len(row["text"] or b"")
    if block:
        yield block


def bags(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms and, of the vocabulary, its term numbers with their counts."""
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"n": [], "terms": [], "counts": []}
            for text in batch.column("text"):
                words = word_bytes(text.as_py())
                held = Counter(map(vocabulary.get, words))
                held.pop(None, None)
                rows["n"].append(len(words))
                rows["terms"].append(sorted(held))
                rows["counts"].append([held[t] for t in rows["terms"][-1]])
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **rows}, schema)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<long>")


class Postings:
    """For each term the queries that use it and how often, in flat arrays."""

    def __init__(self, items: list[list[int]], n_terms: int):
        uses = [(t, i, c) for i, terms in enumerate(items) for t, c in Counter(terms).items()]
        table = np.array(sorted(uses), dtype=np.int64).reshape(-1, 3)
        self.items, self.times = table[:, 1], table[:, 2]
        self.start = np.searchsorted(table[:, 0], np.arange(n_terms + 1))
        self.n_items = len(items)

    def scores(self, row: np.ndarray, term: np.ndarray, points: np.ndarray, n_rows: int) -> np.ndarray:
        """Sums of points by row and query, given the points of each row's terms."""
        length = self.start[term + 1] - self.start[term]
        place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length) + np.repeat(self.start[term], length)
        total = np.zeros(n_rows * self.n_items, dtype=np.int64)
        np.add.at(total, np.repeat(row, length) * self.n_items + self.items[place], np.repeat(points, length) * self.times[place])
        return total.reshape(n_rows, self.n_items)


def best_of_task(classes: DataFrame, postings: Postings, weights: np.ndarray, k: int) -> DataFrame:
    """The k best classes of each task for each query: by score, then by smallest document id."""
    rows_at_once = max(1, SCORES_AT_ONCE // max(1, postings.n_items))

    def best(found: np.ndarray) -> np.ndarray:
        """The k first rows (item, score, first_doc, class) of each item."""
        found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
        first = np.searchsorted(found[:, 0], found[:, 0])
        return found[np.arange(len(found)) - first < k]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((0, 4), dtype=np.int64)
        least = np.ones(postings.n_items, dtype=np.int64)  # a score below this cannot rank any more
        for batch in batches:
            for start in range(0, len(batch), rows_at_once):
                part = batch.slice(start, rows_at_once)
                length = part.column("terms").value_lengths().to_numpy(zero_copy_only=False)
                row = np.repeat(np.arange(len(part)), length)
                term = part.column("terms").flatten().to_numpy(zero_copy_only=False)
                count = part.column("counts").flatten().to_numpy(zero_copy_only=False)
                m = part.column("m").to_numpy(zero_copy_only=False)[row]
                points = weights[term] * ((1_000_000_000 * count) // (1000 * count + 12 * m))
                scores = postings.scores(row, term, points, len(part))
                r, item = np.nonzero(scores >= least)
                ids = [part.column(c).to_numpy(zero_copy_only=False)[r] for c in ("first_doc", "class")]
                kept = best(np.concatenate([kept, np.stack([item, scores[r, item], *ids], axis=1)]))
                full = np.flatnonzero(np.bincount(kept[:, 0], minlength=postings.n_items) == k)
                last = np.searchsorted(kept[:, 0], full, side="right") - 1
                least[full] = kept[last, 1]
        yield pa.RecordBatch.from_arrays([pa.array(kept[:, 0].astype(np.int32)), *[pa.array(c) for c in kept[:, 1:].T]],
                                         names=["item", "score", "first_doc", "class"])

    return classes.mapInArrow(run, TOP_SCHEMA)


def search_block(documents: DataFrame, block: list[tuple], k: int) -> DataFrame:
    """The k best documents for each query of a block: item (its place in the block), rank, doc_id, score."""
    words = sorted({w for _, terms in block for w in terms})
    vocabulary = {w: i for i, w in enumerate(words)}
    table = cut_lineage(bags(documents, vocabulary).withColumn("row", F.monotonically_increasing_id()), "search")
    size = table.agg(F.count_if(F.col("n") > 0).alias("n"), F.sum("n").alias("words")).first()
    frequency = np.zeros(len(words))
    for term, n in table.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # within the vocabulary
        frequency[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * size["n"] + 2) / (2 * d + 1))) for d in frequency], dtype=np.int64)

    m = F.expr(f"75 + (25 * n * {size['n']}L) div {size['words'] or 1}L").alias("m")
    bag = ["hash", "m", "terms", "counts"]  # the hash deals classes out, the other columns tell them apart
    counted = table.where(F.size("terms") > 0).select("row", "doc_id", m, "terms", "counts").withColumn(
        "hash", F.xxhash64("m", "terms", "counts"))
    classes = counted.groupBy(*bag).agg(F.coalesce(F.min("doc_id"), F.lit(LAST)).alias("first_doc"), F.min("row").alias("class"))
    postings = Postings([[vocabulary[w] for w in terms] for _, terms in block], len(words))
    per_item = Window.partitionBy("item")
    ranked = best_of_task(classes, postings, weights, k).withColumn(
        "place", F.row_number().over(per_item.orderBy(F.desc("score"), "first_doc", "class")))
    chosen = cut_lineage(ranked.where(F.col("place") <= k).drop("place", "first_doc"), "search")

    wanted = chosen.select("class").distinct()
    models = counted.join(wanted, F.col("row") == F.col("class")).select("class", *bag)
    in_class = Window.partitionBy("class").orderBy(F.asc_nulls_last("doc_id"))
    members = counted.join(models, bag).select("class", "doc_id").withColumn("place", F.row_number().over(in_class))
    expanded = chosen.join(members.where(F.col("place") <= k).drop("place"), "class")
    rank = F.row_number().over(per_item.orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return expanded.withColumn("rank", rank).where(F.col("rank") <= k).select("item", "rank", "doc_id", "score")


def search(documents: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k best documents with a score above 0 for each query (``item_id, text``): item_id, rank, doc_id, score.

    Equal scores rank by ascending document id.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "search")
    schema = f"item_id {queries.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long"
    blocks = 0
    for blocks, block in enumerate(query_blocks(queries), 1):
        ids = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)],
                                    f"item int, {schema.split(',')[0]}")
        found = search_block(documents, block, k).join(ids, "item").select("item_id", "rank", "doc_id", "score")
        found.write.parquet(f"{folder}/block={blocks}")
    if not blocks:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/block={b}" for b in range(1, blocks + 1)])
