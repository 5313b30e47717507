"""The stage pipeline: runs without the optional tables, publishes once, and goes on after a stop."""

from __future__ import annotations

import dataclasses
import os
import tempfile

import pytest

from partnerlens.plans import pipeline
from partnerlens.sources import sinks
from partnerlens.sources.tables import OPTIONAL_TABLES, SCHEMAS


def test_stopped_run_resumes_without_optional_tables(spark, sf001, monkeypatch):
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in set(SCHEMAS) - OPTIONAL_TABLES:
        os.symlink(f"{sf001}/{name}.parquet", f"{folder}/{name}.parquet")
    run = pipeline.Run(spark, folder, tempfile.mkdtemp(prefix="stages-"), rounds=2, final_rounds=2)
    whole = pipeline.STAGES

    def stop(_run):
        raise RuntimeError("stopped")

    monkeypatch.setattr(pipeline, "STAGES", (*whole[:4], dataclasses.replace(whole[4], build=stop)))
    with pytest.raises(RuntimeError, match="stopped"):
        pipeline.run_stages(run)
    master = sinks.latest_published(spark, run.root, "build_master")
    monkeypatch.setattr(pipeline, "STAGES", whole)
    report = pipeline.run_stages(run).orderBy("stage").collect()
    assert sinks.latest_published(spark, run.root, "build_master") == master
    assert [tuple(r["reads"]) for r in report] == [(), (), (1,), (), (1, 2, 3), (4,), (5,), (5,), (5, 6)]
    restaurants = run.read("build_master").count()
    assert [r["row_count"] for r in report if r["stage"] not in (0, 3)] == [restaurants] * 7 and report[3]["row_count"] == 0
    assert pipeline.run_stages(run).orderBy("stage").collect() == report
    actions = run.read("action_list")
    assert actions.where("ML_Predicted_Segment NOT IN ('Rising', 'Hidden Gem')").count() == 0
    assert run.read("learner_comparison").count() == 4 and run.read("tuning_grid").count() == 16
