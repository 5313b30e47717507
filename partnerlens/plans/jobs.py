"""End-to-end jobs. Each takes a session and the folder of raw tables and returns its result DataFrame.

These are the entry points a scheduler or notebook calls; the building blocks live in ``operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlens.operators import attribution, forecast
from partnerlens.operators import bookings as bk
from partnerlens.operators import entities as ent
from partnerlens.operators import external as ext
from partnerlens.operators import features as feat
from partnerlens.operators import influencers as inf
from partnerlens.operators import next_segment, outcomes
from partnerlens.operators import portfolio as pf
from partnerlens.operators import profiling as prof
from partnerlens.operators import promotion, ranking
from partnerlens.operators import reviews as rv
from partnerlens.operators import scoring as sc
from partnerlens.operators import trends
from partnerlens.operators import web
from partnerlens.plans import stages
from partnerlens.session import new_run_dir
from partnerlens.sources import sinks
from partnerlens.sources.tables import read_table


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


# ---- bookings -------------------------------------------------------------------------------------------

def booking_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Per restaurant booking totals and rates after test-account exclusion and booking dedup."""
    return bk.booking_kpis(_t(spark, base, "bookings"))


def booking_kpis_no_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Per restaurant booking totals counting every export row."""
    return bk.booking_kpis_no_dedup(_t(spark, base, "bookings"))


def strict_gmv(spark: SparkSession, base: str) -> DataFrame:
    """Per restaurant gross merchandise value in baht under the strict revenue filters."""
    return bk.strict_gmv(_t(spark, base, "bookings"))


def valid_booking_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Per restaurant counts and no-show rate over valid confirmed reservations."""
    return bk.valid_booking_kpis(_t(spark, base, "bookings"))


def true_cancel_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per restaurant cancellation rate with edits set apart."""
    return bk.true_cancel_rate(_t(spark, base, "bookings"))


def internal_score(spark: SparkSession, base: str) -> DataFrame:
    """Platform performance score 0-100 per restaurant from revenue and bookings."""
    return bk.internal_score_of(bk.booking_kpis(_t(spark, base, "bookings")))


def top_partners(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k restaurants with the best internal score (ties by smaller id)."""
    scored = internal_score(spark, base)
    top = ranking.top_k(scored, [("internal_score", True), ("restaurant_id", False)], k, "rank")
    return top.select(F.col("rank").cast("int").alias("rank"), "restaurant_id", "total_revenue", "total_bookings",
                      "internal_score")


# ---- influencer posts -----------------------------------------------------------------------------------

def influencer_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Per restaurant influencer views, likes, comments and distinct influencers."""
    return inf.influencer_kpis(_t(spark, base, "posts"))


def normalize_post_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per post strict and loose readings of the hand-typed counts."""
    return inf.normalize_post_metrics(_t(spark, base, "posts"))


def paid_post_efficiency(spark: SparkSession, base: str) -> DataFrame:
    """Price, views and cost per view of each paid post."""
    return inf.paid_post_efficiency(_t(spark, base, "posts"))


def approx_unique_kols(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct influencers per restaurant."""
    return inf.approx_unique_kols(_t(spark, base, "posts"))


# ---- web traffic ----------------------------------------------------------------------------------------

def catalog_slugs(spark: SparkSession, base: str) -> DataFrame:
    """Slug to restaurant id lookup from the partner catalog."""
    return web.catalog_slugs(_t(spark, base, "partner_catalog"))


def page_slugs(spark: SparkSession, base: str) -> DataFrame:
    """Slug of every distinct page path."""
    return web.page_slugs(_t(spark, base, "page_views"))


def web_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Per restaurant web views and purchase revenue."""
    return web.web_traffic(_t(spark, base, "page_views"), _t(spark, base, "partner_catalog"))


def top_pages(spark: SparkSession, base: str) -> DataFrame:
    """The ten most viewed page paths."""
    return web.top_pages(_t(spark, base, "page_views"))


def approx_top_pages(spark: SparkSession, base: str) -> DataFrame:
    """The ten most viewed page paths found approximately in one pass."""
    return web.approx_top_pages(_t(spark, base, "page_views"))


# ---- entities and master --------------------------------------------------------------------------------

def entity_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Listing row with deduplicated tags and rating."""
    return ent.entity_metadata(_t(spark, base, "listings"), _t(spark, base, "tags"), _t(spark, base, "ratings"))


def resolve_identity(spark: SparkSession, base: str) -> DataFrame:
    """English name, Thai name and location per listed restaurant."""
    return ent.resolve_identity(_t(spark, base, "listings"), _t(spark, base, "partner_catalog"),
                                _t(spark, base, "tags"))


def entity_spine(spark: SparkSession, base: str) -> DataFrame:
    """The restaurant ids covered by the master table."""
    catalog = _t(spark, base, "partner_catalog")
    return ent.entity_spine(bk.booking_kpis(_t(spark, base, "bookings")), _t(spark, base, "listings"),
                            inf.influencer_kpis(_t(spark, base, "posts")),
                            web.web_traffic(_t(spark, base, "page_views"), catalog))


def master(spark: SparkSession, base: str) -> DataFrame:
    """The 29-column master table, unpublished."""
    return ent.build_master(*(_t(spark, base, n) for n in (
        "bookings", "listings", "tags", "ratings", "partner_catalog", "posts", "page_views")))


# ---- scores and labels ----------------------------------------------------------------------------------

def _scored(spark: SparkSession, base: str) -> DataFrame:
    return stages.scored_portfolio(spark, base)


def momentum_score(spark: SparkSession, base: str) -> DataFrame:
    """Influencer momentum 0-100 per master restaurant."""
    return _scored(spark, base).select("restaurant_id", "momentum_score")


def external_quality_score(spark: SparkSession, base: str) -> DataFrame:
    """External reputation 0-100 per master restaurant from map rating and review volume."""
    return _scored(spark, base).select("restaurant_id", "gmaps_rating", "gmaps_reviews",
                                       "composite_external_rating", "reliability_factor", "external_quality_score")


def priority_score(spark: SparkSession, base: str) -> DataFrame:
    """Rule-based marketing priority per master restaurant."""
    return _scored(spark, base).select("restaurant_id", "internal_score", "momentum_score", "external_quality_score",
                                       "stability_score", "final_priority_score")


def validation_status(spark: SparkSession, base: str) -> DataFrame:
    """Validation tag per master restaurant."""
    return _scored(spark, base).select("restaurant_id", "validation_status")


def efficiency_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per guest, revenue per view and bookings per view per master restaurant."""
    return sc.efficiency_ratios(stages.master_table(spark, base)).select(
        "restaurant_id", "revenue_per_guest", "revenue_per_view", "booking_conversion_rate")


def encode_region(spark: SparkSession, base: str) -> DataFrame:
    """Region code per listed restaurant."""
    return entity_metadata(spark, base).select("restaurant_id", feat.region_code(F.col("places")).alias("region_encoded"))


def encode_cuisine(spark: SparkSession, base: str) -> DataFrame:
    """Cuisine code per listed restaurant."""
    return entity_metadata(spark, base).select(
        "restaurant_id", feat.cuisine_code(F.col("primary_cuisine"), F.col("secondary_cuisines")).alias("cuisine_encoded"))


def region_counts(spark: SparkSession, base: str) -> DataFrame:
    """Listed restaurants per region code."""
    return encode_region(spark, base).groupBy("region_encoded").agg(F.count(F.lit(1)).alias("restaurants"))


def label_thresholds(spark: SparkSession, base: str) -> DataFrame:
    """The seven label thresholds over the scored master."""
    return feat.label_thresholds(_scored(spark, base))


def approx_label_thresholds(spark: SparkSession, base: str) -> DataFrame:
    """The seven label thresholds from approximate quantile sketches."""
    return feat.label_thresholds(_scored(spark, base), approximate=True)


def segment_labels(spark: SparkSession, base: str) -> DataFrame:
    """Rule label per master restaurant."""
    return _scored(spark, base).select("restaurant_id", "target_label")


def label_counts(spark: SparkSession, base: str) -> DataFrame:
    """Master restaurants per rule label, with shares."""
    labels = _scored(spark, base).select("target_label")
    total = labels.agg(F.count(F.lit(1)).alias("__n"))
    per = labels.groupBy("target_label").agg(F.count(F.lit(1)).alias("restaurants"))
    return per.crossJoin(F.broadcast(total)).select(
        "target_label", "restaurants", (F.col("restaurants") / F.col("__n") * 100.0).alias("share_pct"))


def winsorize_features(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, web views and bookings capped at their 95th percentile."""
    w = feat.winsorize(stages.master_table(spark, base))
    return w.select("restaurant_id", "total_revenue_clipped", "web_views_clipped", "total_bookings_clipped",
                    "total_revenue_cap", "web_views_cap", "total_bookings_cap")


def one_hot_encode(spark: SparkSession, base: str) -> DataFrame:
    """Region and cuisine indicator columns per master restaurant."""
    coded = feat.one_hot(feat.encode_categories(stages.master_table(spark, base)))
    return coded.select("restaurant_id", *[f"region_{i}" for i in range(1, 10)],
                        *[f"cuisine_{i}" for i in range(1, 8)])


def opportunity_gap(spark: SparkSession, base: str) -> DataFrame:
    """Gap between recent reviews and booking activity per master restaurant."""
    m = stages.master_table(spark, base)
    vel = rv.review_velocity(m.select("restaurant_id"), _t(spark, base, "reviews")).select("restaurant_id", "reviews_l30d")
    return feat.opportunity_gap(m.join(vel, "restaurant_id", "left")).select(
        "restaurant_id", "reviews_l30d", "internal_opportunity_gap", "weighted_opportunity_gap")


# ---- serving view and dashboards ------------------------------------------------------------------------

def portfolio_view(spark: SparkSession, base: str) -> DataFrame:
    """The ranked serving table behind the dashboards."""
    return stages.serving_view(spark, base)


def portfolio_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Whole-portfolio ranking by rule-based priority score."""
    scored = _scored(spark, base).select("restaurant_id", "final_priority_score")
    return ranking.global_rank(scored, [("final_priority_score", True), ("restaurant_id", False)], "overall_rank")


# Default dashboard filter selection.
FILTER_SEGMENTS = ["Rising", "Hidden Gem", "Stable"]
FILTER_CUISINES = ["Thai", "Japanese", "Seafood", "Other"]
FILTER_MIN_SCORE = 20.0


def filter_portfolio(spark: SparkSession, base: str) -> DataFrame:
    """The dashboard filter with its default selection, ranked afresh."""
    from partnerlens.config import REGION_NAMES
    return pf.filter_portfolio(portfolio_view(spark, base), FILTER_SEGMENTS, list(REGION_NAMES.values()),
                               FILTER_CUISINES, FILTER_MIN_SCORE)


def score_bands(spark: SparkSession, base: str) -> DataFrame:
    """High, medium or low tier per restaurant."""
    return pf.score_bands(portfolio_view(spark, base))


def portfolio_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Headline portfolio figures."""
    return pf.portfolio_kpis(portfolio_view(spark, base))


def segment_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, share and mean score per segment in display order."""
    return pf.segment_summary(portfolio_view(spark, base))


def segment_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Counts by cuisine and segment and by region and segment."""
    return pf.segment_breakdown(portfolio_view(spark, base))


def category_scores(spark: SparkSession, base: str) -> DataFrame:
    """Mean priority score per cuisine."""
    return pf.category_scores(portfolio_view(spark, base))


def filter_options(spark: SparkSession, base: str) -> DataFrame:
    """Choices offered by the dashboard filters."""
    return pf.filter_options(portfolio_view(spark, base))


def paginate(spark: SparkSession, base: str, page: int = 3, size: int = 10) -> DataFrame:
    """One page of the ranked priority table."""
    return pf.paginate(portfolio_view(spark, base), page, size)


def search_entities(spark: SparkSession, base: str, text: str = "kitchen") -> DataFrame:
    """Name search over the whole serving view."""
    return pf.search_entities(portfolio_view(spark, base), text)


def export_priority_list(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """The downloadable priority list, written as one quoted CSV file; returns the written rows."""
    rows = pf.priority_list(portfolio_view(spark, base))
    root = out_root or new_run_dir(spark, "exports")
    path = sinks.write_single_csv(rows, root, "priority_list", order="rank")
    return spark.read.schema("rank bigint, name string, segment string, score double, cuisine string, region string") \
        .option("header", True).option("escape", '"').option("multiLine", True).csv(path)


def dashboard_snapshot(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """The web dashboard payload, written as one JSON document; returns the written row."""
    snap = pf.dashboard_snapshot(portfolio_view(spark, base))
    root = out_root or new_run_dir(spark, "exports")
    path = sinks.write_single_json(snap, root, "dashboard_snapshot")
    return spark.read.schema(snap.schema).json(path)


def opportunity_points(spark: SparkSession, base: str) -> DataFrame:
    """Platform performance against customer rating per restaurant."""
    scored = _scored(spark, base)
    return pf.opportunity_points(stages.serving_view(spark, base, scored), scored)


def publish_predictions(spark: SparkSession, base: str) -> DataFrame:
    """The serving table ranked by the latest stored predictions, published once for every dashboard query."""
    return stages.published(spark, base, "predicted_view", lambda: pf.predicted_view(
        _t(spark, base, "prediction_snapshots"), _scored(spark, base)), (*stages.SCORED_INPUTS, "prediction_snapshots"))


def entity_profile(spark: SparkSession, base: str, name: str | None = None) -> DataFrame:
    """Profile card of one restaurant by exact display name (default: the top-ranked restaurant)."""
    view = stages.serving_view(spark, base)
    if name is None:
        name = view.filter(F.col("overall_rank") == 1).select("display_name").first()[0]
    return pf.entity_profile(view, _scored(spark, base), publish_predictions(spark, base), name)


# ---- reviews --------------------------------------------------------------------------------------------

def score_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Rule-based compound polarity of every non-null review."""
    return rv.score_reviews(_t(spark, base, "reviews"), _t(spark, base, "lexicon"))


def sentiment_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per restaurant sentiment mean, variance, count and score from lexicon polarity."""
    return rv.sentiment_summary(rv.lexicon_polarity(_t(spark, base, "reviews"), _t(spark, base, "lexicon")))


def review_sentiment(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Stage three: rule-based review scores summarised per restaurant and published."""
    summary = rv.sentiment_summary(score_reviews(spark, base))
    root = out_root or new_run_dir(spark, "published")
    path = sinks.publish_table(summary, root, "review_sentiment")
    return spark.read.parquet(path)


def calibrate_lexicon(spark: SparkSession, base: str) -> DataFrame:
    """Each lexicon word against the stars of the reviews that use it."""
    return rv.calibrate_lexicon(_t(spark, base, "reviews"), _t(spark, base, "review_stars"), _t(spark, base, "lexicon"))


def review_intents(spark: SparkSession, base: str) -> DataFrame:
    """Per listed restaurant review intent flags."""
    return rv.review_intents(_t(spark, base, "listings"), _t(spark, base, "reviews"))


def review_velocity(spark: SparkSession, base: str) -> DataFrame:
    """Per listed restaurant recent against year-ago review counts."""
    return rv.review_velocity(_t(spark, base, "listings"), _t(spark, base, "reviews"))


# ---- external signals -----------------------------------------------------------------------------------

def extract_page_likes(spark: SparkSession, base: str) -> DataFrame:
    """Social page likes per facebook search row."""
    return ext.extract_page_likes(_t(spark, base, "search_results"))


def extract_listing_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Review-site rating and review count per wongnai search row."""
    return ext.extract_listing_ratings(_t(spark, base, "search_results"))


def _names(spark: SparkSession, base: str) -> DataFrame:
    return stages.master_table(spark, base).select("restaurant_name_en")


def fuzzy_name_match(spark: SparkSession, base: str) -> DataFrame:
    """Each hashtag matched to the most similar restaurant English name (similarity at least 60)."""
    return ext.hashtag_matches(_t(spark, base, "videos"), _names(spark, base))


def hashtag_engagement(spark: SparkSession, base: str) -> DataFrame:
    """Short-video plays, likes and shares per matched restaurant name."""
    return ext.hashtag_engagement(_t(spark, base, "videos"), _names(spark, base))


def search_reputation(spark: SparkSession, base: str) -> DataFrame:
    """Best social likes and review-site rating and count per matched restaurant name."""
    return ext.search_reputation(_t(spark, base, "search_results"), _names(spark, base))


def external_signals(spark: SparkSession, base: str, master: DataFrame | None = None) -> DataFrame:
    m = master if master is not None else stages.master_table(spark, base)
    return ext.external_signals(m, _t(spark, base, "map_ratings"), _t(spark, base, "videos"),
                                _t(spark, base, "search_results"))


def build_external_signals(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Stage two: external signals for every master restaurant, published."""
    signals = external_signals(spark, base)
    root = out_root or new_run_dir(spark, "published")
    return spark.read.parquet(sinks.publish_table(signals, root, "external_signals"))


def social_score_portfolio(spark: SparkSession, base: str) -> DataFrame:
    """The earlier multi-platform scoring over master and external signals."""
    m = stages.master_table(spark, base)
    signals = external_signals(spark, base, m).drop("restaurant_name_en")
    scored = sc.social_priority_score(m.join(signals, "restaurant_id", "left"))
    return scored.select("restaurant_id", "momentum_score", "external_quality_score", "internal_score",
                         "stability_score", "final_priority_score", "validation_status")


def score_portfolio(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Stage four: master, map ratings and sentiment merged and scored; published.

    The signals matched by name cover too few restaurants to score on and are left to ``social_score_portfolio``.
    """
    m = stages.master_table(spark, base)
    sentiment = rv.sentiment_summary(rv.score_reviews(_t(spark, base, "reviews"), _t(spark, base, "lexicon")))
    scored = stages.score_rows(m, _t(spark, base, "map_ratings"), sentiment)
    root = out_root or new_run_dir(spark, "published")
    return spark.read.parquet(sinks.publish_table(scored, root, "scored_portfolio"))


def build_master(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Stage one: the integrated master, published atomically; returns the published table."""
    m = ent.build_master(*(_t(spark, base, n) for n in stages.MASTER_INPUTS))
    root = out_root or new_run_dir(spark, "published")
    return spark.read.parquet(sinks.publish_table(m, root, "master"))


# ---- attribution and forecast ---------------------------------------------------------------------------

def audit_attribution(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """How much of each raw source reaches a restaurant; the lost rows are published for repair."""
    tables = {name: _t(spark, base, name) for name in (*attribution.SOURCES, "listings")}
    root = out_root or new_run_dir(spark, "published")
    lost = spark.read.parquet(sinks.publish_table(attribution.lost_rows(tables, _names(spark, base)), root, "quarantine"))
    return attribution.attribution_report(tables, lost)


def forecast_bookings(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Next month's bookings per restaurant, beside forecasts for the last three months and their published errors."""
    root = out_root or new_run_dir(spark, "published")
    made = spark.read.parquet(sinks.publish_table(forecast.forecast_bookings(_t(spark, base, "bookings")), root, "forecasts"))
    sinks.publish_table(forecast.forecast_errors(made).coalesce(1), root, "forecast_errors")
    return made


# ---- profiling ------------------------------------------------------------------------------------------

def profile_table(spark: SparkSession, base: str) -> DataFrame:
    """Missing-value profile of the raw booking export."""
    return prof.profile_table(_t(spark, base, "bookings"))


def lorenz_curve(spark: SparkSession, base: str) -> DataFrame:
    """Revenue concentration curve over restaurants from the raw booking rows."""
    return prof.lorenz_curve(_t(spark, base, "bookings"))


def revenue_concentration(spark: SparkSession, base: str) -> DataFrame:
    """Share of revenue earned by the top 20 percent of restaurants."""
    return prof.revenue_concentration(bk.booking_kpis(_t(spark, base, "bookings")))


def lead_time_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Lead-time setting across listed restaurants in thirty one-day bins, with the median."""
    return prof.lead_time_distribution(_t(spark, base, "listings"))


def density_curve(spark: SparkSession, base: str) -> DataFrame:
    """Gaussian kernel density of lead time on a 200-point grid."""
    return prof.density_curve(_t(spark, base, "listings"))


def traffic_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Views per page below the 95th percentile in fifty bins."""
    return prof.traffic_histogram(_t(spark, base, "page_views"))


CSV_EXPORTS = (*stages.MASTER_INPUTS, "reviews", "videos", "search_results", "map_ratings")


def load_csv_exports(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Load every CSV export of a folder into a published typed table and profile all columns."""
    root = out_root or new_run_dir(spark, "tables")
    tables = {name: spark.read.parquet(sinks.publish_table(read_table(spark, folder, name, fmt="csv"), root, name))
              for name in CSV_EXPORTS}
    return prof.column_profile(tables)


def profile_inputs(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Stage zero: every profile of the raw inputs published; returns an index of what was written."""
    root = out_root or new_run_dir(spark, "profiles")
    parts = {
        **{f"{name}_missing_values": prof.profile_table(_t(spark, base, name)) for name in CSV_EXPORTS},
        "lorenz_curve": lorenz_curve(spark, base),
        "revenue_concentration": revenue_concentration(spark, base),
        "traffic_histogram": traffic_histogram(spark, base),
        "top_pages": top_pages(spark, base),
        "lead_time_distribution": lead_time_distribution(spark, base),
        "lead_time_density": density_curve(spark, base),
        "paid_post_efficiency": paid_post_efficiency(spark, base),
    }
    rows = []
    for name, df in parts.items():
        path = sinks.publish_table(df, root, name)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "profile string, path string, rows bigint")


# ---- reports over time ------------------------------------------------------------------------------------

def monthly_momentum(spark: SparkSession, base: str) -> DataFrame:
    """Monthly bookings per restaurant against the same season a year earlier, ranked by growth."""
    return trends.monthly_momentum(_t(spark, base, "bookings"))


def traffic_booking_lag(spark: SparkSession, base: str) -> DataFrame:
    """Whether bookings follow page views, per restaurant, and after how many weeks."""
    return trends.traffic_booking_lag(_t(spark, base, "bookings"), _t(spark, base, "page_views"),
                                      _t(spark, base, "partner_catalog"))


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Share of each month's diners who book again at the same restaurant."""
    return trends.cohort_retention(_t(spark, base, "bookings"), _t(spark, base, "booking_diners"))


def segment_drift(spark: SparkSession, base: str) -> DataFrame:
    """Restaurants that moved between segments from one prediction snapshot to the next."""
    return trends.segment_drift(_t(spark, base, "prediction_snapshots"))


# ---- where marketing pays off -------------------------------------------------------------------------------

def seat_pressure(spark: SparkSession, base: str) -> DataFrame:
    """Partners near capacity: the usual daily peak of seated guests against the highest one."""
    return outcomes.seat_pressure(_t(spark, base, "bookings"))


def segment_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Whether restaurants gained bookings after each prediction snapshot, by predicted segment."""
    return outcomes.segment_outcomes(_t(spark, base, "prediction_snapshots"), _t(spark, base, "bookings"))


def diagnose_declining(spark: SparkSession, base: str) -> DataFrame:
    """Figures in which declining restaurants fall behind others of their region and cuisine, worst first."""
    cancels = bk.true_cancel_rate(_t(spark, base, "bookings")).select("restaurant_id", "true_cancel_rate")
    stars = outcomes.mean_stars(_t(spark, base, "reviews"), _t(spark, base, "review_stars"))
    rows = _scored(spark, base).withColumns({"region_name": feat.region_name(F.col("region_encoded")),
                                             "cuisine_name": feat.cuisine_name(F.col("cuisine_encoded"))})
    return outcomes.diagnose_declining(rows.join(cancels, "restaurant_id", "left").join(stars, "restaurant_id", "left"))


def predict_next_segments(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """The segment each restaurant will probably have next, for all snapshots but the first.

    How good the predictions of past snapshots were is published beside them, as ``next_segment_quality``.
    """
    root = out_root or new_run_dir(spark, "published")
    found = next_segment.predict_next_segments(_t(spark, base, "prediction_snapshots"), _t(spark, base, "bookings"))
    made = spark.read.parquet(sinks.publish_table(found, root, "next_segments"))
    sinks.publish_table(next_segment.prediction_quality(made).coalesce(1), root, "next_segment_quality")
    return made


def cross_promotion(spark: SparkSession, base: str) -> DataFrame:
    """Places to advertise each rising restaurant or hidden gem: the ten others that share most of its diners."""
    return promotion.cross_promotion(_t(spark, base, "prediction_snapshots"), _t(spark, base, "bookings"), _t(spark, base, "booking_diners"))
