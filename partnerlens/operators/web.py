"""Web analytics jobs: slugs from links and paths, traffic attributed to restaurants, page profiles."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.functions.text import slug_from_link, slug_from_path
from partnerlens.operators.bookings import first_by_key

# Python code of this module runs inside Spark tasks; ship it with the task so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def catalog_slugs(catalog: DataFrame) -> DataFrame:
    """Slug -> restaurant id from the partner catalog links; the highest src_order wins a shared slug."""
    rows = catalog.select(slug_from_link("link").alias("slug"), F.col("id").alias("restaurant_id"), "src_order")
    rows = rows.filter(F.col("slug").isNotNull() & (F.col("slug") != ""))
    return first_by_key(rows, "slug", [F.col("src_order").desc()]).select("slug", "restaurant_id")


def page_slugs(page_views: DataFrame) -> DataFrame:
    """The slug named by each distinct non-null page path."""
    paths = page_views.select("page_path").filter(F.col("page_path").isNotNull()).distinct()
    return paths.select("page_path", slug_from_path("page_path").alias("slug"))


def path_totals(page_views: DataFrame) -> DataFrame:
    """Views and revenue summed per page path: the pre-aggregation that every traffic job starts from."""
    return (page_views.filter(F.col("page_path").isNotNull())
            .groupBy("page_path")
            .agg(F.sum("screen_page_views").alias("views"), F.sum("purchase_revenue").alias("revenue")))


def web_traffic(page_views: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per restaurant web views and purchase revenue, attributing rows by the slug in their path.

    Rows are reduced per path (partial aggregation on the fact table) before the slug lookup join, so the
    join sees one row per distinct path.
    """
    per_path = path_totals(page_views).withColumn("slug", slug_from_path("page_path"))
    per_path = per_path.filter(F.col("slug").isNotNull() & (F.col("slug") != ""))
    joined = per_path.join(catalog_slugs(catalog), "slug", "inner")
    return (joined.groupBy("restaurant_id")
            .agg(F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("web_views"),
                 F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("web_revenue")))


def top_pages(page_views: DataFrame, k: int = 10) -> DataFrame:
    """The k paths with the most summed views, ties by path."""
    totals = path_totals(page_views).select("page_path", F.coalesce("views", F.lit(0)).alias("views"))
    head = totals.orderBy(F.col("views").desc(), F.col("page_path").asc()).limit(k)
    w = Window.orderBy(F.col("views").desc(), F.col("page_path").asc())
    return head.select(F.row_number().over(w).cast("int").alias("rank"), "page_path", "views")


def approx_top_pages(page_views: DataFrame, k: int = 10, error: float = 0.001) -> DataFrame:
    """Approximate heavy hitters in one pass: a per-partition Misra-Gries summary merged across partitions.

    Each partition keeps at most ceil(1 / error) counters (Arrow batches, numpy), so memory is fixed and the
    merged summaries underestimate any path by at most ``error`` times the total views. The merged summary
    has a fixed size bound, so the final top-k runs over a small table.
    """
    import numpy as np
    import pandas as pd

    capacity = int(np.ceil(1.0 / error))
    schema = "page_path string, views long"

    def summarize(batches):
        counts: dict[str, int] = {}
        for pdf in batches:
            grouped = pdf.dropna(subset=["page_path"]).groupby("page_path")["screen_page_views"].sum(min_count=0)
            for path, v in grouped.items():
                v = int(v) if pd.notna(v) else 0
                if v <= 0:
                    continue
                counts[path] = counts.get(path, 0) + v
                if len(counts) > capacity:
                    cut = sorted(counts.values(), reverse=True)[capacity]
                    counts = {p: c - cut for p, c in counts.items() if c - cut > 0}
        yield pd.DataFrame({"page_path": list(counts.keys()), "views": list(counts.values())},
                           columns=["page_path", "views"]).astype({"views": "int64"})

    partial = page_views.select("page_path", "screen_page_views").mapInPandas(summarize, schema)
    merged = partial.groupBy("page_path").agg(F.sum("views").alias("views_estimate"))
    head = merged.orderBy(F.col("views_estimate").desc(), F.col("page_path").asc()).limit(k)
    w = Window.orderBy(F.col("views_estimate").desc(), F.col("page_path").asc())
    return head.select(F.row_number().over(w).cast("int").alias("rank"), "page_path", "views_estimate")


# Reference SQL (DuckDB) for the catalog slug lookup.
CATALOG_SLUGS_SQL = """
SELECT slug, restaurant_id FROM (
  SELECT slug, id AS restaurant_id, row_number() OVER (PARTITION BY slug ORDER BY src_order DESC) AS rn FROM (
    SELECT split_part(string_split(trim(link, E' \\t\\n\\r'), '/')[-1], '?', 1) AS slug, id, src_order
    FROM partner_catalog WHERE link IS NOT NULL)
  WHERE slug <> '')
WHERE rn = 1
"""

# Reference SQL (DuckDB) for page slugs.
PAGE_SLUGS_SQL = """
SELECT page_path,
  CASE WHEN strpos(page_path, 'restaurants/') > 0 THEN
    regexp_extract(substr(page_path, strpos(page_path, 'restaurants/') + 12), '^([^/?]*)', 1) END AS slug
FROM (SELECT DISTINCT page_path FROM page_views WHERE page_path IS NOT NULL)
"""

# Reference SQL (DuckDB) for per-restaurant web traffic.
WEB_TRAFFIC_SQL = f"""
WITH cs AS ({CATALOG_SLUGS_SQL}), ps AS ({PAGE_SLUGS_SQL})
SELECT cs.restaurant_id, CAST(COALESCE(SUM(v.screen_page_views), 0) AS BIGINT) AS web_views,
       COALESCE(SUM(v.purchase_revenue), 0.0) AS web_revenue
FROM page_views v JOIN ps ON v.page_path = ps.page_path JOIN cs ON ps.slug = cs.slug
GROUP BY cs.restaurant_id
"""

# Reference SQL (DuckDB) for the ten most viewed pages.
TOP_PAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY views DESC, page_path) AS INTEGER) AS rank, page_path, views FROM (
  SELECT page_path, CAST(COALESCE(SUM(screen_page_views), 0) AS BIGINT) AS views
  FROM page_views WHERE page_path IS NOT NULL GROUP BY page_path)
ORDER BY views DESC, page_path LIMIT 10
"""
