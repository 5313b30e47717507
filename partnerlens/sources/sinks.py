"""Publishing sinks: stage tables written to fresh run folders, valid only once complete."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from partnerlens.session import cut_lineage

SUCCESS_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def publish_table(df: DataFrame, root: str, name: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` to a new run folder ``root/name/run-<id>`` and return it.

    Spark's commit protocol writes ``_SUCCESS`` only after every task committed, so readers use the newest
    run folder that carries the marker and never see a half-written table. Earlier runs stay untouched.
    """
    target = f"{root.rstrip('/')}/{name}/run-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        (writer.option("header", True).option("quoteAll", False).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(target))
    elif fmt == "json":
        writer.json(target)
    else:
        writer.format(fmt).save(target)
    return target


def latest_published(spark: SparkSession, root: str, name: str) -> str | None:
    """The newest complete run folder of a published table, or None."""
    fs, hpath = _fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(hpath):
        return None
    best = None
    for status in fs.listStatus(hpath):
        p = status.getPath()
        if not p.getName().startswith("run-"):
            continue
        if not fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, SUCCESS_MARKER)):
            continue
        if best is None or status.getModificationTime() > best[0]:
            best = (status.getModificationTime(), p.toString())
    return best[1] if best else None


def write_single_csv(df: DataFrame, root: str, name: str, order: str | None = None) -> str:
    """Write one headered, standard-quoted CSV file (a header even when ``df`` is empty), sorted by ``order``.

    The rows are computed in parallel and written first; only their copy into the one file is a single task.
    """
    one = cut_lineage(df, "exports").coalesce(1)
    return publish_table(one.sortWithinPartitions(order) if order else one, root, name, fmt="csv")


def write_single_json(df: DataFrame, root: str, name: str) -> str:
    """Write a one-row DataFrame as one JSON document."""
    return publish_table(df.coalesce(1), root, name, fmt="json")
