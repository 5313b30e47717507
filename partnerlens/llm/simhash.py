"""SimHash near-duplicates: fingerprints that differ in at most two bits link, and links chain into groups.

Links are found without comparing pairs:

1. Embedding. A fingerprint becomes the bit counts of its 32 two-bit segments. Each differing bit moves one count
   by one, so the Manhattan distance of two such points never exceeds the number of differing bits.
2. Grid range-join. Two grid points within distance two share a grid point within distance one of both. Each
   fingerprint visits its own cell and the direct neighbours; one that meets nobody has no link and leaves here.
3. Exact check. The same argument holds for the fingerprints themselves: they differ in at most two bits exactly if
   some 64-bit value is within one bit of both. The rest visit these 65 values. At most 65 fingerprints can meet at
   one value, so no group grows with the data, however many near copies there are.

Equal fingerprints are merged before all this, so a text copied a million times costs one row.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlens.llm.common import per_text
from partnerlens.llm.components import connected_components
from partnerlens.session import cut_lineage

MAX_BITS = 2
_LOW = 0x5555555555555555  # the lower bit of every segment


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash over word shingles; 0 for a text without words.

    ASCII letters are lower-cased, words end at ASCII white space, repeats count. A text shorter than one shingle is
    hashed whole. A bit is set if it is set in more than half the shingles' hashes.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, grams, repeat(42))), np.uint8).reshape(-1, 8)
    counts = np.ones(len(hashes), np.float32) @ np.unpackbits(hashes, axis=1).astype(np.float32)
    return int(np.packbits(counts * 2 > len(hashes)).view(">i8")[0])


def fingerprints(texts: Column, shingle: int = 3) -> Column:
    """SimHash of each text as a long."""
    def setup() -> Callable:
        return lambda batch: [fingerprint(t, shingle) for t in batch]
    return per_text(setup, "bigint")(texts)


def _bit(k: int) -> Column:
    return F.lit(1 << k if k < 63 else -(1 << 63))


def _cell(value: Column) -> Column:
    """The grid cell of a fingerprint: per segment its count, written 00, 01 or 11 so that one bit is one step."""
    above = F.shiftrightunsigned(value, 1)
    any_set, both_set = value.bitwiseOR(above).bitwiseAND(F.lit(_LOW)), value.bitwiseAND(above).bitwiseAND(F.lit(_LOW))
    return any_set.bitwiseOR(F.shiftleft(both_set, 1))


def _around(cell: Column) -> Column:
    """A cell and its direct neighbours; null where a count would leave 0 to 2."""
    steps = []
    for k in range(0, 64, 2):
        steps += [F.when(F.getbit(cell, F.lit(k + 1)) == 0, cell.bitwiseXOR(_bit(k))),
                  F.when(F.getbit(cell, F.lit(k)) == 1, cell.bitwiseXOR(_bit(k + 1)))]
    return F.array(cell, *steps)


def linked_fingerprints(values: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``fp``) within two bits of each other.

    Chains of links join exactly the fingerprints that chains of such pairs join; not every pair is listed.
    """
    visits = (values.select("fp", _cell(F.col("fp")).alias("cell"))
              .select("fp", F.explode(_around(F.col("cell"))).alias("cell"))
              .where("cell IS NOT NULL"))
    met = visits.groupBy("cell").agg(F.min("fp").alias("lo"), F.max("fp").alias("hi")).where("lo < hi").select("cell")
    near = visits.join(met, "cell", "left_semi").select("fp").distinct()
    values_near = F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(_bit(k)) for k in range(64)])
    return (near.select("fp", F.explode(values_near).alias("point"))
            .groupBy("point").agg(F.collect_set("fp").alias("group")).where(F.size("group") > 1)
            .select(F.explode("group").alias("a"), F.array_min("group").alias("b")).where("a <> b").distinct())


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Rows (row, doc_id, fp, component_id, first_row): every document with its group of near-duplicates.

    ``component_id`` is the smallest doc_id reachable over links, null if the group has none. ``row`` numbers the
    input rows, and ``first_row`` names the one that represents the group: that of the smallest doc_id, then of the
    lowest number, so exactly one row of a group is it even where rows repeat. Texts without words share fingerprint
    zero and link like any other. Only doc_id and text are read, and ``row`` where the input already has it.
    """
    if max_bits != MAX_BITS:
        raise ValueError("links are found through values within one bit of both ends: two differing bits")
    number = F.col("row") if "row" in documents.columns else F.monotonically_increasing_id()
    table = cut_lineage(documents.select(number.alias("row"), "doc_id", fingerprints(F.col("text"), shingle).alias("fp")),
                        "simhash")
    own = F.min(F.struct(F.col("doc_id").isNull().alias("n"), "doc_id", "row"))
    distinct = cut_lineage(table.groupBy("fp").agg(own.alias("best")), "simhash")
    groups = connected_components(linked_fingerprints(distinct.select("fp")))
    merged = (groups.join(distinct, F.col("node") == F.col("fp")).groupBy("root").agg(F.min("best").alias("group_best")))
    best = (distinct.join(groups.join(merged, "root"), F.col("node") == F.col("fp"), "left")
            .select(F.col("fp").alias("key"), F.coalesce("group_best", "best").alias("best")))
    return table.join(best, F.col("fp") == F.col("key")).select(
        "row", "doc_id", "fp", F.col("best.doc_id").alias("component_id"), F.col("best.row").alias("first_row"))
