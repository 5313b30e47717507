"""Mixes sources to target shares by copying whole documents a whole number of times.

A source's target asks for the same fractional number of copies of each of its documents. Pivotal rounding settles the
fractions: of two documents one gives words to the other, at random and so that expectations hold, until one of them has a
whole number of copies; the other goes on to meet the next. Words are only moved, so a source ends off its target by part
of one document. Documents meet in blocks, and what each block leaves open meets again in blocks, up a tree, so no task
holds more than a block. Each block takes documents of all lengths and lets the longest meet first, which leaves a short
one open. Documents that hold over a hundredth of their source, at most a hundred of them, settle first among themselves;
what that gains or loses spreads evenly over the shares of the others.

Choices follow from a hash of the documents' places in the order of source, size and id, so another run over the same rows
gives the same mix. Null and empty texts have size 0 and are never taken. Rows without a source form a source of their own,
the last one. Repeated rows are documents of their own. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlens.operators.ranking import global_rank
from partnerlens.session import cut_lineage

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No source is repeated more often than this.
MOST_COPIES = 3
#: Documents that settle their fractions in one array.
BLOCK = 64
#: A document with more than one in so many of its source's words settles first.
LARGE = 100
ROWS_PER_RANK_TASK = 10_000
WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Words that the mix takes of each source (``source, source_size, target``).

    Sources share all words by weight. One that would be repeated too often stops at its limit and leaves the rest to the
    others by weight. Taken in the order of limit against weight, exactly the first sources stop, so running sums tell
    which.
    """
    totals = cut_lineage(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "mixing")
    placed = global_rank(totals, [("source", False)], "number")
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), ((F.col("number") - 1) % len(weights) + 1).cast("int"))
    limit = (most_copies * F.col("source_size")).cast("double")
    limited = placed.withColumns({"weight": weight.cast("double"), "limit": limit}).withColumn("ratio", F.col("limit") / F.col("weight"))
    summed = cut_lineage(global_rank(limited, [("ratio", False), ("number", False)], "order",
                                     running_sums={"limits": "limit", "weights": "weight"}), "mixing")
    whole = F.broadcast(summed.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("all_weights")))
    left = F.col("words") - F.col("limits") + F.col("limit")  # once all sources before this one have stopped
    others = F.col("all_weights") - F.col("weights") + F.col("weight")
    stopped = summed.crossJoin(whole).withColumn("stops", left * F.col("weight") > F.col("limit") * others)
    rest = F.broadcast(stopped.agg(F.try_divide(
        F.max("words") - F.coalesce(F.sum(F.when(F.col("stops"), F.col("limit"))), F.lit(0.0)),
        F.max("all_weights") - F.coalesce(F.sum(F.when(F.col("stops"), F.col("weight"))), F.lit(0.0))).alias("per_weight")))
    target = F.when(F.col("stops"), F.col("limit")).otherwise(F.least("limit", F.col("weight") * F.col("per_weight")))
    return stopped.crossJoin(rest).select("source", "number", "source_size", target.alias("target"))


def _meet(state: Column, other: Column) -> Column:
    """One document settles against the open one: words move until either has a whole number of copies."""
    mine = state["open"]
    held, room = mine["share"] * mine["size"], (1 - mine["share"]) * mine["size"]
    other_held, other_room = other["share"] * other["size"], (1 - other["share"]) * other["size"]
    gain, loss = F.least(room, other_held), F.least(held, other_room)
    chance = F.pmod(F.xxhash64(mine["place"], other["place"]), F.lit(2 ** 40)) / F.lit(2.0 ** 40)
    gains = chance * (gain + loss) < loss

    def settled(document: Column, up: bool) -> Column:
        return F.array(F.struct(document["doc_id"].alias("doc_id"), document["size"].alias("size"), F.lit(up).alias("up")))

    def still_open(document: Column, words: Column) -> Column:
        share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), document["share"] + words / document["size"]))
        return document.withField("share", share)

    def state_of(open_: Column, done: Column) -> Column:
        return F.struct(open_.alias("open"), F.concat(state["done"], done).alias("done"))

    return (F.when(gains & (room <= other_held), state_of(still_open(other, -gain), settled(mine, True)))
            .when(gains, state_of(still_open(mine, gain), settled(other, False)))
            .when(held <= other_room, state_of(still_open(other, loss), settled(mine, False)))
            .otherwise(state_of(still_open(mine, -loss), settled(other, True))))


def settle(documents: DataFrame, rows: int) -> DataFrame:
    """Whether each document gets its last copy (``number, doc_id, size, up``).

    ``documents`` (``number`` of the source, ``place, doc_id, size, share``) stand in order at places 1 to ``rows``.
    """
    done, spots = [], max(1, rows)
    level = documents.select("number", F.col("place").alias("spot"), F.struct("place", "doc_id", "size", "share").alias("open"))
    while True:
        spots = -(-spots // BLOCK)  # at most BLOCK neighbours share a remainder
        blocks = level.groupBy("number", (F.col("spot") % spots).alias("spot")).agg(
            F.array_sort(F.collect_list("open")).alias("open"))
        nothing = F.expr("CAST(array() AS array<struct<doc_id: %s, size: bigint, up: boolean>>)"
                         % documents.schema["doc_id"].dataType.simpleString())
        start = F.struct(F.col("open")[0].alias("open"), nothing.alias("done"))
        met = F.aggregate(F.slice("open", F.lit(2), F.size("open")), start, _meet)
        level = cut_lineage(blocks.select("number", "spot", met.alias("met")).select("number", "spot", "met.*"), "mixing")
        done.append(level.select("number", F.explode("done").alias("d")).select("number", "d.*"))
        level = level.select("number", "spot", "open")
        if spots == 1:  # one document of each source is left
            last = level.select("number", "open.doc_id", "open.size", (F.col("open.share") >= 0.5).alias("up"))
            for part in done:
                last = last.unionByName(part)
            return last


def _spread(placed: DataFrame, first: DataFrame) -> DataFrame:
    """Per source the change of the other documents' shares that makes up for the large ones (``number, change``)."""
    words = F.sum(F.when(~F.col("large"), F.col("size")))
    asked = F.sum(F.when(F.col("large"), F.col("size") * F.col("share")))
    given = first.groupBy("number").agg(F.sum(F.when(F.col("up"), F.col("size")).otherwise(0)).alias("given"))
    return placed.groupBy("number").agg(words.alias("words"), asked.alias("asked")).join(given, "number").select(
        "number", F.try_divide(F.col("asked") - F.col("given"), F.col("words")).alias("change"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies, taken (words)."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    sizes = cut_lineage(documents.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size"),
                                         F.xxhash64("doc_id").alias("mark"), F.monotonically_increasing_id().alias("row")), "mixing")
    sources = cut_lineage(source_targets(sizes, weights, most_copies), "mixing")
    copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    whole = sources.withColumns({"copies": F.floor(copies), "share": copies - F.floor(copies)})
    rows = sizes.count()
    order = [("source", False), ("size", True), ("mark", False), ("row", False)]
    ranked = global_rank(sizes, order, "place", rows_per_bucket=ROWS_PER_RANK_TASK, total=rows)
    same = F.col("d.source").eqNullSafe(F.col("s.source"))
    placed = cut_lineage(ranked.alias("d").join(whole.alias("s"), same).select(
        "number", "place", "doc_id", "size", "share", (F.col("size") * LARGE > F.col("source_size")).alias("large")), "mixing")
    open_ = (F.col("size") > 0) & (F.col("share") > 0) & (F.col("share") < 1)
    first = cut_lineage(settle(placed.where(open_ & F.col("large")), 1), "mixing")
    spread = _spread(placed, first)
    others = placed.where(~(open_ & F.col("large"))).join(spread, "number", "left").withColumn(
        "share", F.when(open_, F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("share") + F.coalesce("change", F.lit(0.0)))))
        .otherwise(F.col("share"))).select("number", "place", "doc_id", "size", "share")
    settled = settle(others.where(open_), rows).unionByName(first).unionByName(
        others.where(~open_).select("number", "doc_id", "size", (F.col("share") >= 1).alias("up")))
    total = F.col("copies") + F.col("up").cast("long")
    return settled.join(whole, "number").select("doc_id", "source", "size", "source_size", "target", total.alias("copies"),
                                                (F.col("size") * total).alias("taken"))
