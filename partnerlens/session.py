"""Spark session helpers and the shared work folder used for checkpoints, published tables and stream state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    app_name: str = "partnerlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
    driver_memory: str | None = "8g",
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    AQE stays on so shuffle partitions coalesce and skewed joins split at run time; stream state is kept in
    RocksDB. The Spark UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # keyed stream state (one entry per booking id) lives in RocksDB, not in executor heap memory
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if driver_memory:
        conf["spark.driver.memory"] = driver_memory
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, published tables and stream state.

    It is the session's ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a local-mode
    session with neither set gets a fresh private temporary folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="partnerlens-work-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, never reused folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{kind}/run-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, kind: str = "stages") -> DataFrame:
    """Materialise ``df`` as a Parquet table in a fresh folder under the shared work root and read it back.

    Lost executors then recompute nothing upstream, and later queries over the stage get column pruning
    and pushed filters at the scan, which a checkpointed RDD does not offer. The table is complete once
    Spark's commit has written ``_SUCCESS``.
    """
    path = new_run_dir(df.sparkSession, kind)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
