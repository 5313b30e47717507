"""Secret scan: where credentials stand in a text, and which of them belong to one owner only.

Patterns find candidate values. Each value is hashed, and the hashes are counted over the whole corpus by distinct
repositories and owners: a value that several owners carry, or that stands in many repositories of one, is a copied
example; a value that one owner alone holds in a few places looks live. Everything is DataFrame code; the secrets
themselves are never written, only their SHA-256.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlens.session import cut_lineage

#: (kind, pattern, group that holds the value, least length of the value). Matches are leftmost and do not overlap.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: A value in more repositories than this is a copied example, even if all belong to one owner.
LIVE_REPOSITORIES = 10
#: Matches placed in one array at a time.
PIECE = 128


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, order: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of one pattern. Offsets follow from the lengths of the matches and of the pieces between them.

    Matches are placed piece by piece, since an array that grows by one match at a time is copied for each of them.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    zipped = _bind(matches, lambda m: F.arrays_zip(m.alias("m"), values.alias("v"), F.slice(F.split(text, pattern, -1), 1, F.size(m)).alias("g")))
    steps = F.transform(zipped, lambda s: F.struct(F.length(s["g"]).alias("gap"), F.length(s["m"]).alias("size"), s["v"].alias("v")))
    none = F.expr("CAST(array() AS array<struct<start:int,ord:int,kind:string,end:int,hash:string,mixed:boolean>>)")

    def step(acc: Column, s: Column) -> Column:
        start = acc["at"] + s["gap"]
        end = start + s["size"]
        span = F.struct(start.alias("start"), F.lit(order).alias("ord"), F.lit(kind).alias("kind"), end.alias("end"),
                        F.sha2(s["v"], 256).alias("hash"),
                        (s["v"].rlike("[0-9]") & s["v"].rlike("[A-Za-z]")).alias("mixed"))
        kept = F.when(F.length(s["v"]) >= least, F.concat(acc["out"], F.array(span))).otherwise(acc["out"])
        return F.struct(end.alias("at"), kept.alias("out"))

    def cut(steps: Column) -> Column:
        last = F.floor((F.size(steps) - 1) / PIECE).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(steps, i * PIECE + 1, F.lit(PIECE)))

    def place(pieces: Column) -> Column:
        lengths = F.transform(pieces, lambda p: F.aggregate(p, F.lit(0), lambda a, s: a + s["gap"] + s["size"]))
        starts = F.aggregate(lengths, F.array(F.lit(0)), lambda a, n: F.concat(a, F.array(F.element_at(a, -1) + n)))
        return F.flatten(F.zip_with(pieces, F.slice(starts, 1, F.size(pieces)), lambda p, at: F.aggregate(
            p, F.struct(at.alias("at"), none.alias("out")), step, lambda acc: acc["out"])))

    return F.when(text.rlike(pattern), _bind(_bind(steps, cut), place)).otherwise(none)


def scan_secrets(documents: DataFrame, owner: str = "source", repository: str = "doc_id",
                 patterns: tuple = PATTERNS) -> DataFrame:
    """Per document: ``spans`` array<struct<start, ord, kind, end, hash, owners, repositories, live>>, by start.

    Offsets are code points, ends exclusive. ``live`` marks a value that one owner alone holds, in at most
    ``LIVE_REPOSITORIES`` repositories, and that mixes letters and digits. Null texts have no spans. A null owner or
    repository counts as one of its own. Repeated rows each get their spans but count once as a repository. Columns
    besides doc_id, text, owner and repository are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id"),
                            F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                            F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
                            *[_spans(text, i, *p).alias(f"s{i}") for i, p in enumerate(patterns)])
    # One narrow table without the texts; row numbers are fixed once it is written.
    found = cut_lineage(rows.select("row", "doc_id", "owner", "repository",
                                    F.array_sort(F.concat(*[f"s{i}" for i in range(len(patterns))])).alias("spans")),
                        "secrets")
    each = found.select("row", "owner", "repository", F.explode("spans").alias("span"))
    frequency = (each.groupBy(F.col("span.hash").alias("hash"), "owner", "repository").agg(F.lit(1).alias("one"))
                 .groupBy("hash", "owner").agg(F.count("one").alias("n"))
                 .groupBy("hash").agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories")))
    one_holder = (F.col("owners") == 1) & (F.col("repositories") <= LIVE_REPOSITORIES)
    judged = (each.select("row", "span", F.col("span.hash").alias("hash")).join(frequency, "hash")
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                  "span.start", "span.ord", "span.kind", "span.end", "hash", "owners", "repositories",
                  (one_holder & F.col("span.mixed")).alias("live")))).alias("judged")))
    none = F.expr("CAST(array() AS array<struct<start:int,ord:int,kind:string,end:int,hash:string,owners:bigint,"
                  "repositories:bigint,live:boolean>>)")
    return found.select("row", "doc_id").join(judged, "row", "left").select(
        "doc_id", F.coalesce("judged", none).alias("spans"))


def summarise_secrets(scanned: DataFrame) -> DataFrame:
    """One row per scanned document: counts by kind, live and copied values, and the spans as text.

    A live value adds a span of kind ``live`` beside the one that found it.
    """
    def text_of(span: Column, kind: Column) -> Column:
        return F.concat_ws(":", kind, span["start"].cast("string"), span["end"].cast("string"))

    def count(test: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("spans", test)).cast("long")

    base = F.array_join(F.transform("spans", lambda s: text_of(s, s["kind"])), ",")
    added = F.flatten(F.transform("spans", lambda s: F.when(
        s["live"], F.array(text_of(s, s["kind"]), text_of(s, F.lit("live")))).otherwise(F.array(text_of(s, s["kind"])))))
    def of_kind(kind: str) -> Column:
        return count(lambda s: s["kind"] == kind).alias(f"n_{kind}")

    return scanned.select(
        "doc_id", *[of_kind(kind) for kind, *_ in PATTERNS],
        F.sha2(base, 256).alias("base_sha256"), F.array_join(added, ",").alias("spans"),
        count(lambda s: s["live"]).alias("n_live"), count(lambda s: ~s["live"]).alias("n_copied"))
