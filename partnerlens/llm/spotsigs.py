"""SpotSigs fingerprints: short chains of content words that follow very common words.

Common words are anchors, and so is a fixed share of all other words, chosen by their hash. The next content words after
an anchor, anchors skipped, form a signature together with it. Running prose has many anchors and boilerplate few, so
the set of signatures describes what a text says; the words chosen by hash give lists and texts in other languages
signatures too. One rule holds for every text, so a passage has the same signatures wherever it stands. Two fingerprints are as alike as their sets overlap (Jaccard). Sets whose lengths fall in partitions too far apart cannot
reach a threshold and are not compared, and a comparison ends once the rest can no longer reach it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from hashlib import sha256
from math import log
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlens.llm.common import per_text

#: Very common words of English, German, French and Spanish.
ANCHORS = frozenset("""
    a an and are as at be by for from in is it of on or that the this to was were with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les on par pour que qui sur un une
    como con del el es las los no para por se su una y
""".split())
CHAIN = 2
#: One in so many other words is an anchor as well.
HASHED_SHARE = 4
_HEX = 8


def signatures(text: str | None, anchors: frozenset[str] = ANCHORS, chain: int = CHAIN) -> list[str]:
    """Sorted distinct signature hashes of a text. A text without words has none."""
    words = (text or "").lower().split()
    anchors = anchors.union(w for w in set(words) if crc32(w.encode("utf-8", "replace")) % HASHED_SHARE == 0)
    spots = [i for i, word in enumerate(words) if word in anchors]
    content = [word for word in words if word not in anchors]
    # anchors up to a spot do not count as content
    chains = {(words[i], *content[i - k:i - k + chain]) for k, i in enumerate(spots)}
    if content:
        chains.add(("", *content[:chain]))  # the start of a text is an anchor, so the shortest have a signature
    return sorted({"%08x" % crc32(" ".join(c).encode("utf-8", "replace")) for c in chains})


def length_partition(size: int, at_least: float) -> int:
    """Partition of a set by its length: sets that reach ``at_least`` lie in the same one or in neighbours."""
    return int(log(max(1, size)) / -log(at_least)) if 0 < at_least < 1 else 0


def likeness(a: list[str], b: list[str], at_least: float = 0.0) -> float:
    """Jaccard similarity of two sorted signature lists, or 0 as soon as it must stay below ``at_least``."""
    if not a or not b:
        return float(not a and not b)
    if abs(length_partition(len(a), at_least) - length_partition(len(b), at_least)) > 1:
        return 0.0
    if at_least <= 0:
        shared = len(set(a).intersection(b))
        return shared / (len(a) + len(b) - shared)
    i = j = shared = 0
    while i < len(a) and j < len(b):
        most = shared + min(len(a) - i, len(b) - j)
        if most < at_least * (len(a) + len(b) - most) - 1e-9:
            return 0.0
        shared += a[i] == b[j]
        i, j = i + (a[i] <= b[j]), j + (b[j] <= a[i])
    value = shared / (len(a) + len(b) - shared)
    return value if value >= at_least - 1e-9 else 0.0


def _route(documents: DataFrame) -> DataFrame:
    """Texts dealt into ranges of doc_id; each range also gets the first text of the next one, marked as ``extra``.

    Only the cut points and the first id of each range, a few numbers per shuffle partition, reach the driver.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))  # null ids come first
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
    ranges = 8 * parts  # several to a partition, so chance does not load one of them with too many
    cuts = rows.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 10_000)).first()[0] or []
    cuts = sorted(set(cuts))

    def find() -> Callable:
        return lambda keys: [bisect_left(cuts, k) for k in keys]

    firsts = {r["part"]: r["key"] for r in
              rows.select("key", per_text(find, "int")(F.col("key")).alias("part")).groupBy("part").agg(F.min("key").alias("key"))
              .collect()}
    order = sorted(firsts)
    before = {part: order[i - 1] for i, part in enumerate(order)}  # the first range follows the last

    def targets() -> Callable:
        def of(k: int) -> list[dict]:
            part = bisect_left(cuts, k)
            own = [{"part": part, "extra": False}]
            return own + [{"part": before[part], "extra": True}] if firsts[part] == k else own
        return lambda keys: [of(k) for k in keys]

    route = per_text(targets, "array<struct<part:int,extra:boolean>>")
    return (rows.select("*", route(F.col("key")).alias("to")).select("doc_id", "text", "key", F.inline("to"))
            .repartition(parts, "part").sortWithinPartitions("part", "extra", "key", F.xxhash64("text")))


SCHEMA = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double, n_signatures bigint")


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text, of an edited version, and their likeness to each other and to the next text.

    The edited version has its second half replaced by the start of the next document in order of doc_id; the first
    follows the last. Null texts count as empty, and empty texts are alike. Rows that share an id follow each other in
    the order of a hash of their text. One text at a time is held besides the current Arrow batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for i in range(0, batch.num_rows, 200):
                    part = batch.slice(i, 200)
                    yield from zip(*(part.column(c).to_pylist() for c in ("part", "extra", "doc_id", "text")))

        def compared() -> Iterator[tuple]:
            last = None  # (part, doc_id, text, signatures)
            for part, extra, doc_id, text in rows():
                if last is None and extra:
                    continue
                sigs = signatures(text)
                if last is not None:
                    _, own_id, own, own_sigs = last
                    half = len(own) // 2
                    edited = own[:len(own) - half] + text[:half]
                    edited_sigs = signatures(edited)
                    yield (own_id, len(own), sha256(edited.encode("utf-8", "replace")).hexdigest(), "".join(own_sigs),
                           "".join(edited_sigs), likeness(own_sigs, edited_sigs), likeness(own_sigs, sigs), len(own_sigs))
                last = None if extra else (part, doc_id, text, sigs)

        def as_batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        names = [c.split()[0] for c in SCHEMA.split(", ")]
        types = [{"bigint": pa.int64(), "string": pa.string(), "double": pa.float64()}[c.split()[1]]
                 for c in SCHEMA.split(", ")]
        held: list[tuple] = []
        for row in compared():
            held.append(row)
            if len(held) == 500:
                yield as_batch(held)
                held = []
        if held:
            yield as_batch(held)

    return _route(documents).select("part", "extra", "doc_id", "text").mapInArrow(run, SCHEMA)
