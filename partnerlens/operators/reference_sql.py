"""Reference SQL (DuckDB dialect) for the scoring, labelling and serving queries, as tests of the jobs.

Each statement runs over the raw tables registered as views under their own names. They are composed from
the per-source reference statements beside the operators, and the region and cuisine CASE chains are
generated from the same rule constants the jobs use.
"""

from __future__ import annotations

from partnerlens import config as C
from partnerlens.operators.bookings import BOOKING_KPIS_SQL, TRUE_CANCEL_RATE_SQL
from partnerlens.operators.entities import ENTITY_METADATA_SQL, MASTER_WITHOUT_LOCATION_SQL


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _rules_case(text: str, rules, default: int) -> str:
    whens = " ".join(
        f"WHEN {' OR '.join(f'contains({text}, {_q(n)})' for n in needles)} THEN {code}" for code, needles in rules)
    return f"CASE {whens} ELSE {default} END"


def region_case(places: str) -> str:
    p = f"lower({places})"
    blanks = ", ".join(_q(b) for b in C.REGION_BLANK_VALUES)
    return (f"CAST(CASE WHEN {places} IS NULL OR {p} IN ({blanks}) THEN {C.REGION_UNKNOWN} "
            f"ELSE {_rules_case(p, C.REGION_RULES, C.REGION_OTHER)} END AS INTEGER)")


def cuisine_case(primary: str, secondary: str) -> str:
    t = f"lower(COALESCE({primary}, 'nan') || ' ' || COALESCE({secondary}, 'nan'))"
    return f"CAST({_rules_case(t, C.CUISINE_RULES, C.CUISINE_OTHER)} AS INTEGER)"


def _decode(code: str, mapping: dict[int, str], default: str) -> str:
    whens = " ".join(f"WHEN {k} THEN {_q(v)}" for k, v in sorted(mapping.items()))
    return f"CASE {code} {whens} ELSE {_q(default)} END"


def _minmax(x: str) -> str:
    return (f"CASE WHEN max({x}) OVER () = min({x}) OVER () OR max({x}) OVER () IS NULL THEN 0.0 "
            f"ELSE ({x} - min({x}) OVER ()) / (max({x}) OVER () - min({x}) OVER ()) * 100 END")


# Internal score per booking-KPI row.
INTERNAL_SCORE_SQL = f"""
WITH k AS ({BOOKING_KPIS_SQL}),
r AS (SELECT restaurant_id, total_revenue, total_bookings,
        0.7 * ln(1 + greatest(total_revenue, 0.0)) + 0.3 * ln(1 + CAST(total_bookings AS DOUBLE)) AS raw FROM k)
SELECT restaurant_id, total_revenue, total_bookings, {_minmax('raw')} AS internal_score FROM r
"""

# The ten best restaurants by internal score.
TOP_PARTNERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY internal_score DESC, restaurant_id) AS INTEGER) AS rank,
  restaurant_id, total_revenue, total_bookings, internal_score
FROM ({INTERNAL_SCORE_SQL}) ORDER BY internal_score DESC, restaurant_id LIMIT 10
"""

# Revenue share of the top 20 percent of restaurants.
REVENUE_CONCENTRATION_SQL = f"""
WITH k AS ({BOOKING_KPIS_SQL}),
r AS (SELECT total_revenue, row_number() OVER (ORDER BY total_revenue DESC, restaurant_id) AS pos,
             COUNT(*) OVER () AS n FROM k)
SELECT CAST((SELECT COUNT(*) FROM k) AS BIGINT) AS restaurants,
  CAST(floor((SELECT COUNT(*) FROM k) * 0.2) AS BIGINT) AS top_n,
  COALESCE((SELECT SUM(total_revenue) FROM r WHERE pos <= floor(n * 0.2)), 0.0) AS top_revenue,
  COALESCE((SELECT SUM(total_revenue) FROM k), 0.0) AS total_revenue,
  CASE WHEN (SELECT SUM(total_revenue) FROM k) > 0 THEN
    COALESCE((SELECT SUM(total_revenue) FROM r WHERE pos <= floor(n * 0.2)), 0.0) / (SELECT SUM(total_revenue) FROM k) * 100
  END AS concentration_pct
"""

# Region and cuisine codes per listed restaurant, and the region counts.
ENCODE_REGION_SQL = f"SELECT restaurant_id, {region_case('places')} AS region_encoded FROM ({ENTITY_METADATA_SQL})"
ENCODE_CUISINE_SQL = (f"SELECT restaurant_id, {cuisine_case('primary_cuisine', 'secondary_cuisines')} AS cuisine_encoded "
                      f"FROM ({ENTITY_METADATA_SQL})")
REGION_COUNTS_SQL = f"SELECT region_encoded, COUNT(*) AS restaurants FROM ({ENCODE_REGION_SQL}) GROUP BY 1"

# The scored and labelled master (sentiment absent), as a chain of CTEs ending in ``labelled``.
_SCORED_CTES = f"""
WITH m AS ({MASTER_WITHOUT_LOCATION_SQL}),
maps AS (SELECT restaurant_id, scraped_rating, CAST(scraped_review_count AS DOUBLE) AS reviews FROM (
           SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY src_order) AS rn FROM map_ratings)
         WHERE rn = 1),
b AS (SELECT m.*, COALESCE(maps.scraped_rating, 0.0) AS gmaps_rating, COALESCE(maps.reviews, 0.0) AS gmaps_reviews
      FROM m LEFT JOIN maps USING (restaurant_id)),
raw AS (SELECT *,
    ln(1 + greatest(kol_views, 0.0)) AS v_raw,
    ln(1 + greatest(kol_likes + kol_comments, 0.0)) AS e_raw,
    0.7 * ln(1 + greatest(total_revenue, 0.0)) + 0.3 * ln(1 + greatest(CAST(total_bookings AS DOUBLE), 0.0)) AS i_raw,
    CASE WHEN gmaps_rating > 0 THEN gmaps_rating ELSE 0.0 END AS composite_external_rating,
    ln(1 + greatest(gmaps_reviews, 0.0)) AS reliability_factor
  FROM b),
sc AS (SELECT *, 0.4 * ({_minmax('v_raw')}) + 0.6 * ({_minmax('e_raw')}) AS momentum_score,
    {_minmax('i_raw')} AS internal_score,
    {_minmax('composite_external_rating * reliability_factor')} AS external_quality_score FROM raw),
pr AS (SELECT *, 0.5 * internal_score + 0.5 * external_quality_score AS stability_score FROM sc),
fin AS (SELECT *, 0.7 * momentum_score + 0.3 * stability_score AS final_priority_score,
    CASE WHEN internal_score > 80 THEN 'Cash Cow'
         WHEN external_quality_score > 60 AND internal_score < 30 THEN 'Hidden Gem'
         WHEN momentum_score > 60 THEN 'Viral Hit'
         WHEN gmaps_reviews > 0 THEN 'Verified' ELSE 'Unknown' END AS validation_status,
    CASE WHEN total_guests > 0 THEN total_revenue / total_guests ELSE 0.0 END AS revenue_per_guest,
    CASE WHEN web_views > 0 THEN total_revenue / web_views ELSE 0.0 END AS revenue_per_view,
    CASE WHEN web_views > 0 THEN total_bookings / web_views ELSE 0.0 END AS booking_conversion_rate,
    {region_case('places')} AS region_encoded,
    {cuisine_case('primary_cuisine', 'secondary_cuisines')} AS cuisine_encoded
  FROM pr),
th AS (SELECT quantile_cont(internal_score, 0.25) AS internal_p25, quantile_cont(internal_score, 0.40) AS internal_p40,
    quantile_cont(internal_score, 0.50) AS internal_p50, quantile_cont(internal_score, 0.60) AS internal_p60,
    quantile_cont(no_show_rate, 0.75) AS no_show_p75,
    quantile_cont(avg_revenue_per_booking, 0.25) AS revenue_per_booking_p25,
    COALESCE(quantile_cont(composite_external_rating, 0.75) FILTER (WHERE composite_external_rating > 0), 999.0)
      AS external_p75 FROM fin),
labelled AS (SELECT fin.*, CASE
    WHEN COALESCE(composite_external_rating > external_p75 AND internal_score < internal_p40, false) THEN 'Hidden Gem'
    WHEN COALESCE(internal_score > internal_p60 AND (no_show_rate > no_show_p75
         OR avg_revenue_per_booking < revenue_per_booking_p25), false) THEN 'Declining'
    WHEN COALESCE(internal_score > internal_p25 AND internal_score < internal_p50
         AND booking_conversion_rate > 0, false) THEN 'Rising'
    ELSE 'Stable' END AS target_label FROM fin, th)
"""

MOMENTUM_SCORE_SQL = _SCORED_CTES + "SELECT restaurant_id, momentum_score FROM labelled"
EXTERNAL_QUALITY_SCORE_SQL = _SCORED_CTES + """SELECT restaurant_id, gmaps_rating, gmaps_reviews,
  composite_external_rating, reliability_factor, external_quality_score FROM labelled"""
PRIORITY_SCORE_SQL = _SCORED_CTES + """SELECT restaurant_id, internal_score, momentum_score, external_quality_score,
  stability_score, final_priority_score FROM labelled"""
VALIDATION_STATUS_SQL = _SCORED_CTES + "SELECT restaurant_id, validation_status FROM labelled"
EFFICIENCY_RATIOS_SQL = _SCORED_CTES + """SELECT restaurant_id, revenue_per_guest, revenue_per_view,
  booking_conversion_rate FROM labelled"""
LABEL_THRESHOLDS_SQL = _SCORED_CTES + "SELECT * FROM th"
SEGMENT_LABELS_SQL = _SCORED_CTES + "SELECT restaurant_id, target_label FROM labelled"
LABEL_COUNTS_SQL = _SCORED_CTES + """SELECT target_label, COUNT(*) AS restaurants,
  COUNT(*) * 100.0 / (SELECT COUNT(*) FROM labelled) AS share_pct FROM labelled GROUP BY target_label"""
PORTFOLIO_RANKING_SQL = _SCORED_CTES + """SELECT restaurant_id, final_priority_score,
  row_number() OVER (ORDER BY final_priority_score DESC, restaurant_id) AS overall_rank FROM labelled"""
PORTFOLIO_VIEW_SQL = _SCORED_CTES + f"""SELECT restaurant_id,
  COALESCE(CASE WHEN trim(restaurant_name_en) <> '' THEN restaurant_name_en END,
           CASE WHEN trim(name) <> '' THEN name END, 'Restaurant ' || CAST(restaurant_id AS VARCHAR)) AS display_name,
  target_label AS segment, final_priority_score AS score,
  {_decode('region_encoded', C.REGION_NAMES, 'Unknown')} AS region_name,
  {_decode('cuisine_encoded', C.CUISINE_NAMES, 'Other')} AS cuisine_name,
  row_number() OVER (ORDER BY final_priority_score DESC, restaurant_id) AS overall_rank,
  total_revenue, total_bookings, web_views, weighted_rating_score, gmaps_rating
FROM labelled"""
WINSORIZE_FEATURES_SQL = _SCORED_CTES + """, caps AS (SELECT quantile_cont(total_revenue, 0.95) AS rc,
  quantile_cont(web_views, 0.95) AS wc, quantile_cont(total_bookings, 0.95) AS bc FROM m)
SELECT restaurant_id,
  CASE WHEN total_revenue > rc THEN rc ELSE total_revenue END AS total_revenue_clipped,
  CAST(CASE WHEN web_views > wc THEN wc ELSE web_views END AS DOUBLE) AS web_views_clipped,
  CAST(CASE WHEN total_bookings > bc THEN bc ELSE total_bookings END AS DOUBLE) AS total_bookings_clipped,
  rc AS total_revenue_cap, wc AS web_views_cap, bc AS total_bookings_cap
FROM m, caps"""

# ---- queries over the serving view ------------------------------------------------------------------------

_VIEW = f"view AS ({PORTFOLIO_VIEW_SQL})"


def _over_view(select: str) -> str:
    return f"WITH {_VIEW} {select}"


SCORE_BANDS_SQL = _over_view("""SELECT restaurant_id, score,
  CASE WHEN score > 70 THEN 'high' WHEN score > 40 THEN 'medium' ELSE 'low' END AS tier FROM view""")

CATEGORY_SCORES_SQL = _over_view("""SELECT cuisine_name, COUNT(*) AS restaurants, AVG(score) AS mean_score,
  CAST(row_number() OVER (ORDER BY AVG(score) DESC NULLS LAST, cuisine_name) AS INTEGER) AS position
FROM view GROUP BY cuisine_name""")

PORTFOLIO_KPIS_SQL = _over_view("""SELECT COUNT(*) AS total,
  COUNT(*) FILTER (WHERE segment = 'Rising') AS rising, COUNT(*) FILTER (WHERE segment = 'Hidden Gem') AS hidden_gem,
  COUNT(*) FILTER (WHERE segment = 'Stable') AS stable, COUNT(*) FILTER (WHERE segment = 'Declining') AS declining,
  COUNT(*) FILTER (WHERE segment IN ('Rising', 'Hidden Gem')) AS actionable,
  COALESCE(AVG(score), 0.0) AS mean_score, MAX(score) AS max_score,
  (SELECT cuisine_name FROM view GROUP BY cuisine_name ORDER BY AVG(score) DESC NULLS LAST, cuisine_name LIMIT 1)
    AS top_cuisine
FROM view""")

SEGMENT_SUMMARY_SQL = _over_view("""SELECT d.position, d.segment, COUNT(v.restaurant_id) AS restaurants,
  CASE WHEN (SELECT COUNT(*) FROM view) > 0 THEN COUNT(v.restaurant_id) * 100.0 / (SELECT COUNT(*) FROM view)
       ELSE 0.0 END AS share_pct,
  AVG(v.score) AS mean_score
FROM (VALUES (1, 'Rising'), (2, 'Hidden Gem'), (3, 'Stable'), (4, 'Declining')) d(position, segment)
LEFT JOIN view v ON v.segment = d.segment GROUP BY d.position, d.segment""")

SEGMENT_BREAKDOWN_SQL = _over_view("""
SELECT 'cuisine' AS dimension, cuisine_name AS value, segment, COUNT(*) AS restaurants FROM view GROUP BY 2, 3
UNION ALL
SELECT 'region' AS dimension, region_name AS value, segment, COUNT(*) AS restaurants FROM view GROUP BY 2, 3""")

PAGINATE_SQL = _over_view("""SELECT overall_rank, restaurant_id, display_name, segment, score,
  CAST(p AS INTEGER) AS page, CAST(pages AS INTEGER) AS pages FROM view,
  (SELECT greatest(1, CAST(ceil(COUNT(*) / 10.0) AS BIGINT)) AS pages,
          least(greatest(3, 1), greatest(1, CAST(ceil(COUNT(*) / 10.0) AS BIGINT))) AS p FROM view) b
WHERE overall_rank > (p - 1) * 10 AND overall_rank <= p * 10""")

SEARCH_ENTITIES_SQL = _over_view("""SELECT CAST(row_number() OVER (ORDER BY score DESC, restaurant_id) AS INTEGER)
  AS hit_rank, restaurant_id, display_name, score
FROM view WHERE contains(lower(display_name), 'kitchen') ORDER BY score DESC, restaurant_id LIMIT 8""")

FILTER_PORTFOLIO_SQL = _over_view(f"""SELECT restaurant_id, display_name, segment, score, region_name, cuisine_name,
  row_number() OVER (ORDER BY score DESC, restaurant_id) AS filtered_rank FROM view
WHERE segment IN ('Rising', 'Hidden Gem', 'Stable')
  AND region_name IN ({", ".join(_q(v) for v in C.REGION_NAMES.values())})
  AND cuisine_name IN ('Thai', 'Japanese', 'Seafood', 'Other') AND score >= 20""")

OPPORTUNITY_POINTS_SQL = f"""WITH {_VIEW}, ps AS ({PRIORITY_SCORE_SQL})
SELECT v.restaurant_id, ps.internal_score AS x, COALESCE(v.weighted_rating_score, 0.0) AS y, v.score, v.display_name,
  v.segment FROM view v JOIN ps USING (restaurant_id)"""

# ---- master-level queries ---------------------------------------------------------------------------------

ENTITY_SPINE_SQL = f"WITH m AS ({MASTER_WITHOUT_LOCATION_SQL}) SELECT restaurant_id FROM m"

ONE_HOT_ENCODE_SQL = f"""WITH m AS ({MASTER_WITHOUT_LOCATION_SQL}),
c AS (SELECT restaurant_id, {region_case('places')} AS r, {cuisine_case('primary_cuisine', 'secondary_cuisines')} AS k FROM m)
SELECT restaurant_id, {", ".join(f"CAST(r = {i} AS INTEGER) AS region_{i}" for i in range(1, 10))},
  {", ".join(f"CAST(k = {i} AS INTEGER) AS cuisine_{i}" for i in range(1, 8))} FROM c"""


def _opportunity_gap_sql() -> str:
    from partnerlens.operators.reviews import REVIEW_VELOCITY_SQL
    velocity = REVIEW_VELOCITY_SQL.replace("FROM listings l LEFT JOIN per USING (restaurant_id)",
                                           "FROM master_rows l LEFT JOIN per USING (restaurant_id)")
    gap = "(vel.reviews_l30d - (mr.total_bookings / CASE WHEN mr.days_in_advance = 0 THEN 1.0 " \
          "ELSE mr.days_in_advance END) * 30 * 0.05)"
    return f"""WITH master_rows AS ({MASTER_WITHOUT_LOCATION_SQL}), vel AS (SELECT * FROM ({velocity}))
SELECT mr.restaurant_id, vel.reviews_l30d, {gap} AS internal_opportunity_gap,
  {gap} * mr.avg_revenue_per_booking AS weighted_opportunity_gap
FROM master_rows mr JOIN vel USING (restaurant_id)"""


OPPORTUNITY_GAP_SQL = _opportunity_gap_sql()

TRAFFIC_HISTOGRAM_SQL = """
WITH t AS (SELECT CAST(COALESCE(SUM(screen_page_views), 0) AS DOUBLE) AS v FROM page_views
           WHERE page_path IS NOT NULL GROUP BY page_path),
c AS (SELECT quantile_cont(v, 0.95) AS p FROM t),
k AS (SELECT v FROM t, c WHERE v < p),
r AS (SELECT MIN(v) AS lo, MAX(v) AS hi FROM k),
b AS (SELECT CASE WHEN hi = lo THEN 0 ELSE CAST(least(floor((v - lo) / ((hi - lo) / 50)), 49) AS INTEGER) END AS bin,
        COUNT(*) AS n FROM k, r GROUP BY 1)
SELECT CAST(s.range AS INTEGER) AS bin, lo + s.range * (hi - lo) / 50 AS lower, lo + (s.range + 1) * (hi - lo) / 50 AS upper,
  CAST(COALESCE(b.n, 0) AS BIGINT) AS paths
FROM range(50) s LEFT JOIN b ON b.bin = s.range, r
"""

# ---- name matching (every probe scored against every name: a brute-force reference) ----------------------


def _ratio_sql(a: str, b: str) -> str:
    return (f"CASE WHEN greatest(length({a}), length({b})) = 0 THEN 0.0 "
            f"ELSE 100.0 * (1 - levenshtein({a}, {b}) / greatest(length({a}), length({b}))) END")


def _sorted_sql(s: str) -> str:
    return f"array_to_string(list_sort(list_filter(regexp_split_to_array({s}, '\\s+'), lambda w: w <> '')), ' ')"


def _compact_sql(s: str) -> str:
    return f"regexp_replace({s}, '[[:space:]]', '', 'g')"


def _similarity_sql(a: str, b: str) -> str:
    la, lb = f"lower({a})", f"lower({b})"
    return (f"greatest({_ratio_sql(la, lb)}, {_ratio_sql(_sorted_sql(la), _sorted_sql(lb))}, "
            f"{_ratio_sql(_compact_sql(la), _compact_sql(lb))})")


_HASHTAGS = """tags AS (SELECT DISTINCT lower(split_part(substr(input, strpos(input, 'tag/') + 4), '?', 1)) AS hashtag
                FROM videos WHERE strpos(input, 'tag/') > 0)"""

FUZZY_NAME_MATCH_SQL = f"""WITH m AS ({MASTER_WITHOUT_LOCATION_SQL}),
names AS (SELECT DISTINCT restaurant_name_en AS name FROM m WHERE restaurant_name_en IS NOT NULL),
{_HASHTAGS},
probes AS (SELECT hashtag, replace(replace(hashtag, 'restaurant', ''), 'bkk', '') AS probe FROM tags),
scored AS (SELECT p.probe, n.name, {_similarity_sql('p.probe', 'n.name')} AS score
           FROM (SELECT DISTINCT probe FROM probes) p, names n),
best AS (SELECT probe, name, score FROM (
           SELECT *, row_number() OVER (PARTITION BY probe ORDER BY score DESC, name) AS rn FROM scored) WHERE rn = 1)
SELECT probes.hashtag, best.name AS matched_name, best.score FROM probes JOIN best USING (probe) WHERE best.score >= 60
"""

HASHTAG_ENGAGEMENT_SQL = f"""WITH fm AS ({FUZZY_NAME_MATCH_SQL}),
per AS (SELECT lower(split_part(substr(input, strpos(input, 'tag/') + 4), '?', 1)) AS hashtag,
          COALESCE(SUM(play_count), 0) AS plays, COALESCE(SUM(digg_count), 0) AS diggs,
          COALESCE(SUM(share_count), 0) AS shares
        FROM videos WHERE strpos(input, 'tag/') > 0 GROUP BY 1)
SELECT fm.matched_name, CAST(SUM(plays) AS BIGINT) AS tiktok_views, CAST(SUM(diggs) AS BIGINT) AS tiktok_likes,
  CAST(SUM(shares) AS BIGINT) AS tiktok_shares
FROM per JOIN fm USING (hashtag) GROUP BY fm.matched_name
"""

# Figures of declining restaurants against every single peer of the same region and cuisine.
DIAGNOSE_DECLINING_SQL = _SCORED_CTES + f""", cancels AS ({TRUE_CANCEL_RATE_SQL}), starred AS (
  SELECT restaurant_id, avg(stars) AS mean_stars FROM reviews JOIN review_stars USING (review_id)
  WHERE stars BETWEEN 1 AND 5 AND restaurant_id IS NOT NULL GROUP BY restaurant_id
), wide AS (
  SELECT l.restaurant_id, COALESCE(target_label = 'Declining', false) AS declining,
    {_decode('region_encoded', C.REGION_NAMES, 'Unknown')} AS region, {_decode('cuisine_encoded', C.CUISINE_NAMES, 'Other')} AS cuisine,
    l.no_show_rate, c.true_cancel_rate, l.avg_revenue_per_booking, mean_stars
  FROM labelled l LEFT JOIN cancels c USING (restaurant_id) LEFT JOIN starred USING (restaurant_id)
), long AS (
  SELECT restaurant_id, declining, region, cuisine, 'no_show_rate' AS metric, no_show_rate AS value, 1 AS sign FROM wide
  UNION ALL SELECT restaurant_id, declining, region, cuisine, 'true_cancel_rate', true_cancel_rate, 1 FROM wide
  UNION ALL SELECT restaurant_id, declining, region, cuisine, 'avg_revenue_per_booking', avg_revenue_per_booking, -1 FROM wide
  UNION ALL SELECT restaurant_id, declining, region, cuisine, 'mean_stars', mean_stars, -1 FROM wide
), judged AS (
  SELECT d.restaurant_id, d.metric, d.value, count(p.value) AS peers, median(p.value) AS peer_median,
    count(*) FILTER (WHERE p.value * p.sign < d.value * d.sign) / nullif(count(p.value), 0) AS better_share
  FROM long d LEFT JOIN long p ON NOT p.declining AND p.region = d.region AND p.cuisine = d.cuisine AND p.metric = d.metric
  WHERE d.declining AND d.value IS NOT NULL GROUP BY d.restaurant_id, d.metric, d.value
)
SELECT *, CAST(row_number() OVER (PARTITION BY restaurant_id ORDER BY better_share DESC NULLS LAST, metric) AS INTEGER) AS problem_rank
FROM judged
"""
