"""How far the sources of a language differ in their words, and which words set a source apart.

Only words that enough documents of a language use count. They are found by refining byte prefixes: a word cannot be in
more documents than any of its prefixes, so prefixes in too few documents are dropped level by level, and whole words are
counted only where their prefixes survived. Survivors are remembered as bits of a map of fixed size, at the checksum of
language and prefix; a shared bit lets a rare word through to the exact count at the end, and never drops one.

Shares are whole numbers per billion with one added occurrence for every kept word, and all arithmetic is exact. Null
texts, languages and sources read as empty ones. A row counts as a document of its own, also when repeated. Other columns
are ignored.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.llm.common import WORDS_OF_LETTERS, word_bytes
from partnerlens.session import cut_lineage

#: The sources of each language, in order.
Groups = dict[str, list[str]]

#: Bytes of the prefixes counted before whole words.
PREFIX_BYTES = (6, 12)
#: Bits of the map of surviving prefixes: 4 MB.
MAP_BITS = 2 ** 25
#: Counts that a task holds before it passes them on.
COUNTS_AT_ONCE = 500_000
BILLION = 1_000_000_000


def _named(documents: DataFrame) -> DataFrame:
    """Language, source and text; what is null reads as empty."""
    def text(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    return documents.select(text("lang").alias("lang"), text("source").alias("source"), text("text").cast("binary").alias("text"))


def _survivors(bits: bytes | None, lang: str, words: Iterable[bytes], length: int) -> list[bytes]:
    """The words whose first ``length`` bytes survived in a language."""
    if bits is None:
        return list(words)
    seed = zlib.crc32(lang.encode() + b"\0")
    places = ((w, zlib.crc32(w[:length], seed) % MAP_BITS) for w in words)
    return [w for w, place in places if bits[place >> 3] >> (place & 7) & 1]


def prefix_counts(documents: DataFrame, length: int, earlier: int, bits: bytes | None) -> DataFrame:
    """Documents by language and word prefix (``lang, prefix, docs``, in parts), for prefixes whose beginning survived."""
    def emit(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            kept = _survivors(bits, lang, found, earlier)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(kept), pa.string()), "prefix": pa.array(kept, pa.binary()),
                                              "docs": pa.array([found[p] for p in kept], pa.int64())})
        counts.clear()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                counts[lang].update({w[:length] for w in word_bytes(text.as_py(), WORDS_OF_LETTERS)})
                if sum(map(len, counts.values())) > COUNTS_AT_ONCE:
                    yield from emit(counts)
        yield from emit(counts)

    return documents.select("lang", "text").mapInArrow(run, "lang string, prefix binary, docs long")


def surviving(counts: DataFrame, least_docs: int) -> bytes:
    """The map with a bit set for every language and prefix in enough documents."""
    kept = counts.groupBy("lang", "prefix").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    place = F.crc32(F.concat(F.encode("lang", "UTF-8"), F.lit(b"\0"), "prefix")) % MAP_BITS
    block = 32_768  # bits in one bitmap of Spark
    parts = kept.select((place / block).cast("int").alias("block"), (place % block).alias("bit")).groupBy("block").agg(
        F.bitmap_construct_agg("bit").alias("bits"))
    found = {r["block"]: bytes(r["bits"]) for r in parts.collect()}
    return b"".join(found.get(i, bytes(block // 8)) for i in range(MAP_BITS // block))


def word_counts(documents: DataFrame, groups: Groups, bits: bytes | None, deepest: int) -> DataFrame:
    """Documents and occurrences by language, source and whole word, in parts, for words whose prefix survived.

    Languages and sources stand as their places in ``groups``.
    """
    langs = {lang: i for i, lang in enumerate(groups)}
    places = {lang: {s: i for i, s in enumerate(sources)} for lang, sources in groups.items()}

    def emit(docs: dict, times: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), found in times.items():
            kept = _survivors(bits, lang, found, deepest)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([langs[lang]] * len(kept), pa.int32()), "word": pa.array(kept, pa.binary()),
                "source": pa.array([places[lang][source]] * len(kept), pa.int32()),
                "docs": pa.array([docs[lang, source][w] for w in kept], pa.int64()),
                "n": pa.array([found[w] for w in kept], pa.int64())})
        docs.clear()
        times.clear()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs: dict[tuple[str, str], Counter] = defaultdict(Counter)
        times: dict[tuple[str, str], Counter] = defaultdict(Counter)
        held = 0
        for batch in batches:
            names = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
            for key, text in zip(names, batch.column("text")):
                words = word_bytes(text.as_py(), WORDS_OF_LETTERS)
                held -= len(times[key])
                times[key].update(words)
                docs[key].update(set(words))
                held += len(times[key])
                if held > COUNTS_AT_ONCE:
                    yield from emit(docs, times)
                    held = 0
        yield from emit(docs, times)

    return documents.mapInArrow(run, "lang int, word binary, source int, docs long, n long")


def kept_words(documents: DataFrame, groups: Groups, least_docs: int = 3) -> DataFrame:
    """Words in at least so many documents of a language, with their occurrences by source in ``cells``."""
    bits, earlier = None, 0
    for length in PREFIX_BYTES:
        bits, earlier = surviving(prefix_counts(documents, length, earlier, bits), least_docs), length
    counted = word_counts(documents, groups, bits, earlier).repartition("lang", "word")  # the one shuffle of both sums
    by_source = counted.groupBy("lang", "word", "source").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    return (by_source.groupBy("lang", "word").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("cells"))
            .where(F.col("docs") >= least_docs).select("lang", "word", "cells"))


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(a billion * (count + 1) / total), divided in two steps so that no product leaves 64 bits."""
    high, rest = np.divmod((count + 1) * 100_000, total)
    return 1 + high * 10_000 + rest * 10_000 // total


def compare_sources(words: DataFrame, groups: Groups, sizes: dict[tuple[int, int], int], vocabulary: dict[int, int]) -> DataFrame:
    """Parts of the divergence between every two sources of a language, and the words that a source uses more than its
    language does: (lang, source, part, item, value)."""
    langs, names = list(groups), [list(sources) for sources in groups.values()]
    occurrences = [np.array([sizes.get((i, j), 0) for j in range(len(n))]) for i, n in enumerate(names)]

    def result(lang: int, source: np.ndarray, part: str, item: list, value: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "lang": pa.array([langs[lang]] * len(value), pa.string()), "source": pa.array([names[lang][s] for s in source], pa.string()),
            "part": pa.array([part] * len(value), pa.string()), "item": pa.array(item, pa.binary()).cast(pa.string()),
            "value": pa.array(value, pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            cells, word = batch.column("cells"), batch.column("word")
            row_lang = batch.column("lang").to_numpy()
            row = np.repeat(np.arange(len(batch)), cells.value_lengths().to_numpy())
            source, n = (cells.flatten().field(c).to_numpy() for c in ("source", "n"))
            for lang in np.unique(row_lang).tolist():
                mine = np.flatnonzero(row_lang == lang)
                here = row_lang[row] == lang
                counts = np.zeros((len(mine), len(names[lang])), dtype=np.int64)
                counts[np.searchsorted(mine, row[here]), source[here]] = n[here]
                shares = share(counts, occurrences[lang] + vocabulary[lang])
                total = sums.setdefault(lang, np.zeros((len(names[lang]),) * 2, dtype=np.int64))
                for i in range(len(total)):  # one source against all, so memory grows with words times sources
                    gap = shares[:, i, None] - shares
                    total[i] += (gap * gap // shares).sum(axis=0)
                whole = share(counts.sum(axis=1), occurrences[lang].sum() + vocabulary[lang])
                w, s = np.nonzero((counts > 0) & (shares > whole[:, None]))
                gap = shares[w, s] - whole[w]
                yield result(lang, s, "term", word.take(pa.array(mine[w])), gap * gap // whole[w])
        for lang, values in sums.items():
            one, other = np.nonzero(~np.eye(len(values), dtype=bool))
            yield result(lang, one, "pair", [names[lang][i].encode() for i in other], values[one, other])

    return words.mapInArrow(run, "lang string, source string, part string, item string, value long")


def audit_sources(documents: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """For each source of a language its divergence from every other source (part ``pair``, all of them) and the words
    that set it apart from its language (part ``term``, the first ``top_terms``): lang, source, part, item, value, rank."""
    named = _named(documents)
    pairs = cut_lineage(named.select("lang", "source").distinct(), "divergence")
    groups: Groups = defaultdict(list)
    for r in pairs.orderBy("lang", "source").collect():  # one row a source; the result has one for every two of them
        groups[r["lang"]].append(r["source"])
    words = cut_lineage(kept_words(named, dict(groups), least_docs), "divergence")
    vocabulary = {r["lang"]: r["count"] for r in words.groupBy("lang").count().collect()}
    cells = words.select("lang", F.explode("cells").alias("cell")).groupBy("lang", "cell.source").agg(F.sum("cell.n").alias("n"))
    sizes = {(r["lang"], r["source"]): r["n"] for r in cells.collect()}
    found = cut_lineage(compare_sources(words, dict(groups), sizes, vocabulary), "divergence")
    others = pairs.join(pairs.select("lang", F.col("source").alias("item")), "lang").where("source != item").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    summed = found.where("part = 'pair'").unionByName(others).groupBy("lang", "source", "part", "item").agg(
        F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    terms = found.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return summed.withColumn("rank", F.row_number().over(order)).unionByName(terms)
