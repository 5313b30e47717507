"""Connected components of a link table, by repeated joins; neither links nor components leave the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlens.session import cut_lineage


def _relink(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Hand each node's neighbours to the smallest node in sight.

    ``pairs`` holds (u, v) as seen from u. The least neighbour is a partial aggregate and joins back by u, so a hub
    with very many links is split like any skewed join.
    """
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = pairs.join(least, "u")
    if larger_only:
        return moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    own = least.where("m < u").select("u", F.col("m").alias("v"))
    return moved.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(own).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``links`` (columns a, b); root is the smallest node of the component.

    Alternates between linking larger neighbours and linking smaller ones to the least node until nothing changes,
    which takes a number of steps logarithmic in the longest chain. Each step is written to the shared work folder, so
    a lost executor repeats one step at most. Null ends and self-links are ignored.
    """
    edges = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .distinct(), "components")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root"))).distinct()
        seen = state
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = cut_lineage(_relink(_relink(both, True), False), "components")
