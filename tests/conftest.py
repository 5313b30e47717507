"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("bookings", "listings", "tags", "ratings", "partner_catalog", "posts", "page_views", "reviews", "videos",
          "search_results", "map_ratings", "lexicon", "booking_diners", "prediction_snapshots", "review_stars")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (SparkSession.builder.master("local[*]").appName("partnerlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "8g")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="partnerlens-test-ckpt-"))
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.001"


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_frames_equal(actual: pd.DataFrame, expected: pd.DataFrame, key, rtol: float = 1e-9) -> None:
    """Equal after sorting by key: same rows, same columns, floats within rtol."""
    key = [key] if isinstance(key, str) else list(key)
    a = actual.sort_values(key).reset_index(drop=True)
    e = expected[list(actual.columns)].sort_values(key).reset_index(drop=True)
    assert len(a) == len(e), f"{len(a)} rows against {len(e)}"
    for c in a.columns:
        x, y = a[c], e[c]
        if x.dtype.kind in "fc" or y.dtype.kind in "fc":
            xs, ys = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            assert np.allclose(xs, ys, rtol=rtol, atol=1e-9, equal_nan=True), f"column {c} differs"
        else:
            assert (x.astype(str).to_numpy() == y.astype(str).to_numpy()).all(), f"column {c} differs"
