"""The whole pipeline in order over one folder: every stage publishes its table once, and later stages read it there.

A stage whose table is complete is skipped, so a run that stopped goes on where it was.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlens.operators import entities as ent
from partnerlens.operators import external as ext
from partnerlens.operators import reviews as rv
from partnerlens.operators import scoring as sc
from partnerlens.operators import segment_model as sm
from partnerlens.operators import selection
from partnerlens.config import CATEGORICAL_FEATURES
from partnerlens.plans import jobs, ml_jobs, stages
from partnerlens.session import work_root
from partnerlens.sources import sinks
from partnerlens.sources.tables import SCHEMAS, read_table


@dataclass(frozen=True)
class Run:
    """One folder of raw tables and the folder where its stages publish."""

    spark: SparkSession
    base: str
    root: str
    rounds: int = ml_jobs.ROUNDS
    final_rounds: int = ml_jobs.FINAL_ROUNDS

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    def read(self, name: str) -> DataFrame:
        """The published table of an earlier stage."""
        path = sinks.latest_published(self.spark, self.root, name)
        if path is None:
            raise FileNotFoundError(f"{name} is not published in {self.root}")
        return self.spark.read.parquet(path)

    def publish(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Publish a table unless it is there, and read it back."""
        if sinks.latest_published(self.spark, self.root, name) is None:
            sinks.publish_table(build(), self.root, name)
        return self.read(name)


def _profiles(run: Run) -> DataFrame:
    jobs.profile_inputs(run.spark, run.base, f"{run.root}/profiles")
    return run.spark.read.parquet(sinks.latest_published(run.spark, f"{run.root}/profiles", "lorenz_curve"))


def _master(run: Run) -> DataFrame:
    return ent.build_master(*map(run.raw, stages.MASTER_INPUTS))


def _signals(run: Run) -> DataFrame:
    return ext.external_signals(run.read("build_master"), run.raw("map_ratings"), run.raw("videos"), run.raw("search_results"))


def _sentiment(run: Run) -> DataFrame:
    return rv.sentiment_summary(rv.score_reviews(run.raw("reviews"), run.raw("lexicon")))


def _scores(run: Run) -> DataFrame:
    signals = run.read("build_external_signals").select("restaurant_id", "gmaps_rating", "gmaps_reviews")
    rows = run.read("build_master").join(signals, "restaurant_id", "left")
    return sc.score_all(stages.with_sentiment(rows, run.read("review_sentiment")))


def _features(run: Run) -> DataFrame:
    return ml_jobs.ml_features(run.read("score_portfolio"), run.raw("reviews"), run.rounds)


def _model_rows(run: Run) -> DataFrame:
    """Stage five's rows with the performance score that expected and residual performance add up to."""
    return run.read("build_ml_features").withColumn("internal_score", F.col("expected_kpi") + F.col("residual_kpi"))


def _segments(run: Run) -> DataFrame:
    table, report = sm.classify(_model_rows(run), ml_jobs.FEATURES, run.final_rounds, run.rounds)
    run.publish("classifier_validation", lambda: run.spark.createDataFrame(report, ml_jobs.VALIDATION).coalesce(1))
    return table


def _selection(run: Run) -> DataFrame:
    rows = _model_rows(run)

    def step(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return run.publish(name, lambda: build().coalesce(1))

    features = selection.kept(step("prune_correlated", lambda: selection.prune_correlated(rows)).orderBy("position"))
    features = selection.kept(step("prune_by_gain", lambda: selection.prune_by_gain(rows, [*features, *CATEGORICAL_FEATURES])))
    kept = selection.kept(step("prune_by_permutation", lambda: selection.prune_by_permutation(rows, features)))
    step("learner_comparison", lambda: selection.compare_models(rows, kept, run.rounds))
    return selection.soft_vote(rows, kept, step("tuning_grid", lambda: selection.tune_model(rows, kept, run.rounds)), run.rounds)


def _ranking(run: Run) -> DataFrame:
    everyone, actions = ml_jobs.ranked_predictions(run.read("classify_segments"), run.read("build_ml_features"))
    run.publish("action_list", lambda: actions)
    return everyone


@dataclass(frozen=True)
class Stage:
    name: str
    reads: tuple[int, ...]
    build: Callable[[Run], DataFrame]


STAGES = (
    Stage("profile_inputs", (), _profiles),
    Stage("build_master", (), _master),
    Stage("build_external_signals", (1,), _signals),
    Stage("review_sentiment", (), _sentiment),
    Stage("score_portfolio", (1, 2, 3), _scores),
    Stage("build_ml_features", (4,), _features),
    Stage("classify_segments", (5,), _segments),
    Stage("select_and_tune_models", (5,), _selection),
    Stage("retention_action_list", (5, 6), _ranking),
)


def run_stages(run: Run) -> DataFrame:
    """Every stage in order; returns what each read and how many rows it published."""
    report = []
    for number, stage in enumerate(STAGES):
        table = run.publish(stage.name, lambda: stage.build(run))
        report.append((number, stage.name, list(stage.reads), table.count()))
    return run.spark.createDataFrame(report, "stage int, query string, reads array<int>, row_count bigint")


def stage_pipeline_run(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """All stages over a folder of raw tables, published under ``root`` or a folder of the session for these inputs."""
    inputs = tuple(t for t in SCHEMAS if t not in ("booking_diners", "prediction_snapshots", "review_stars"))
    root = root or f"{work_root(spark)}/pipeline/{stages.input_fingerprint(spark, base, inputs)}"
    return run_stages(Run(spark, base, root))
