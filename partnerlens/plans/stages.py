"""Shared stage tables: the master, the scored and labelled portfolio and the serving view.

Each is published once per set of raw inputs under the session's work folder. Every later job over the same
inputs, dashboard queries above all, reads it back instead of scanning and joining the raw tables again; changed
inputs or code give new tables.
"""

from __future__ import annotations

import functools
import hashlib
import pathlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlens.operators import entities as ent
from partnerlens.operators import features as feat
from partnerlens.operators import portfolio as pf
from partnerlens.operators import scoring as sc
from partnerlens.session import cut_lineage, work_root
from partnerlens.sources import sinks
from partnerlens.sources.tables import OPTIONAL_TABLES, read_table, table_path

MASTER_INPUTS = ("bookings", "listings", "tags", "ratings", "partner_catalog", "posts", "page_views")
SCORED_INPUTS = (*MASTER_INPUTS, "map_ratings")
MODEL_INPUTS = (*SCORED_INPUTS, "reviews")


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


@functools.cache
def _code_digest() -> str:
    """Digest of the library's own source as loaded by this process, so results made by other code are
    never reused."""
    root = pathlib.Path(__file__).resolve().parent.parent
    h = hashlib.sha1()
    for path in sorted(root.rglob("*.py")):
        h.update(path.read_bytes())
    return h.hexdigest()


def input_fingerprint(spark: SparkSession, base: str, tables: tuple[str, ...], *params) -> str:
    """A key for results that depend only on the given raw tables (size and modification time of every file),
    the parameters and the library code, so a deterministic, expensive result can be reused while all three
    are unchanged."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha1(repr(params).encode())
    h.update(_code_digest().encode())
    for t in tables:
        path = jvm.org.apache.hadoop.fs.Path(table_path(base, t))
        fs = path.getFileSystem(conf)
        if t in OPTIONAL_TABLES and not fs.exists(path):
            continue
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            h.update(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}".encode())
    return h.hexdigest()[:20]


def published(spark: SparkSession, base: str, name: str, build: Callable[[], DataFrame],
              inputs: tuple[str, ...] = SCORED_INPUTS, *params) -> DataFrame:
    """The stage table ``name`` of these raw inputs and parameters, built and published if no job has done so yet."""
    root = f"{work_root(spark)}/stages/{input_fingerprint(spark, base, inputs, *params)}"
    path = sinks.latest_published(spark, root, name) or sinks.publish_table(build(), root, name)
    return spark.read.parquet(path)


def master_table(spark: SparkSession, base: str, materialise: bool = True) -> DataFrame:
    """The integrated master (29 columns, one row per restaurant)."""
    def build() -> DataFrame:
        return ent.build_master(*(read(spark, base, n) for n in MASTER_INPUTS))

    return published(spark, base, "master", build) if materialise else build()


def with_map_signals(master: DataFrame, map_ratings: DataFrame) -> DataFrame:
    j = master.join(sc.map_signals(map_ratings), "restaurant_id", "left")
    return j.withColumns({"gmaps_rating": F.coalesce("gmaps_rating", F.lit(0.0)),
                          "gmaps_reviews": F.coalesce("gmaps_reviews", F.lit(0.0))})


def with_sentiment(df: DataFrame, sentiment: DataFrame | None) -> DataFrame:
    """Attach sentiment columns (0 when a restaurant, or the whole input, has none)."""
    cols = ("raw_average_sentiment", "sentiment_variance", "nlp_review_count", "sentiment_score")
    if sentiment is None:
        return df.withColumns({
            "raw_average_sentiment": F.lit(None).cast("double"), "sentiment_variance": F.lit(0.0),
            "nlp_review_count": F.lit(None).cast("bigint"), "sentiment_score": F.lit(0.0)})
    j = df.join(sentiment.select("restaurant_id", *cols), "restaurant_id", "left")
    return j.withColumns({"sentiment_variance": F.coalesce("sentiment_variance", F.lit(0.0)),
                          "sentiment_score": F.coalesce("sentiment_score", F.lit(0.0))})


def label_rows(master_scored: DataFrame) -> DataFrame:
    """Ratios, region and cuisine codes and the rule label over scored master rows."""
    rows = feat.encode_categories(sc.efficiency_ratios(master_scored))
    return feat.segment_labels(rows, feat.label_thresholds(rows))


def score_rows(master: DataFrame, map_ratings: DataFrame, sentiment: DataFrame | None = None) -> DataFrame:
    """Master rows with map signals, review sentiment and all rule scores."""
    return sc.score_all(with_sentiment(with_map_signals(master, map_ratings), sentiment))


def scored_portfolio(spark: SparkSession, base: str) -> DataFrame:
    """Master rows with map signals, all rule scores, ratios, codes and the rule label, materialised."""
    return published(spark, base, "scored", lambda: label_rows(
        score_rows(master_table(spark, base), read(spark, base, "map_ratings"))))


def serving_view(spark: SparkSession, base: str, scored: DataFrame | None = None) -> DataFrame:
    """The serving view of the dashboards, ranked and materialised once."""
    if scored is not None:
        return cut_lineage(pf.portfolio_view(scored))
    return published(spark, base, "view", lambda: pf.portfolio_view(scored_portfolio(spark, base)))

