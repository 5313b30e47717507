"""Versioned tables for micro-batch sinks: each batch writes one complete version, exactly once.

``foreachBatch`` delivers a batch at least once: after a failure Spark replays it with the same epoch id.
A batch therefore writes its result as version ``v=<epoch>`` in a fresh folder and marks it complete
(Spark's ``_SUCCESS``); a replayed epoch that finds its version complete does nothing. Readers use the
newest complete version, so a stop at any point leaves the previous consistent state in place.

Large stored tables are cut into key buckets. A version of such a table holds only the buckets that its batch touched; a
list of (bucket, version), itself a versioned table, names the folder that is valid for each bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partnerlens.sources.sinks import SUCCESS_MARKER

BUCKETS_SCHEMA = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("version", T.LongType())])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:012d}"


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), SUCCESS_MARKER)):
            out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = complete_versions(spark, root)
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, root: str, schema) -> DataFrame:
    v = latest_version(spark, root)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, v))


def has_version(spark: SparkSession, root: str, version: int) -> bool:
    fs, p, jvm = _fs(spark, version_path(root, version))
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(p, SUCCESS_MARKER)))


def write_version(df: DataFrame, root: str, version: int, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as version ``version`` unless that version is already complete.

    An incomplete folder left by a stopped attempt is replaced; a complete one is never touched.
    """
    spark = df.sparkSession
    if has_version(spark, root, version):
        return
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_path(root, version))


def key_bucket(key: Column, width: int, buckets: int) -> Column:
    """Bucket of a whole-number key. ``width`` neighbouring keys share one, so recent ids lie in few buckets."""
    return F.coalesce(F.pmod(F.floor(key / width), F.lit(buckets)), F.lit(0)).cast("int")


def valid_buckets(spark: SparkSession, root: str, version: int | None) -> dict[int, int]:
    """Bucket -> version of its valid folder, as of a version of the table."""
    if version is None:
        return {}
    rows = spark.read.schema(BUCKETS_SCHEMA).parquet(version_path(f"{root}_buckets", version)).collect()
    return {r["bucket"]: r["version"] for r in rows}


def read_buckets(spark: SparkSession, root: str, valid: dict[int, int], schema: T.StructType,
                 only: set[int] | None = None) -> DataFrame:
    """The stored rows of all buckets, or of some."""
    paths = [f"{version_path(root, v)}/bucket={b}" for b, v in sorted(valid.items()) if only is None or b in only]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_buckets(df: DataFrame, root: str, version: int, valid: dict[int, int], touched: set[int]) -> None:
    """Write the rows of the touched buckets (column ``bucket``) and the list of folders valid from now on.

    The other buckets keep their files. A bucket without rows leaves the list.
    """
    spark = df.sparkSession
    write_version(df.hint("rebalance", "bucket"), root, version, ["bucket"])
    fs, p, _ = _fs(spark, version_path(root, version))
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    written = {int(name.removeprefix("bucket=")) for name in names if name.startswith("bucket=")}
    rows = [(b, v) for b, v in valid.items() if b not in touched] + [(b, version) for b in written]
    write_version(spark.createDataFrame(rows, BUCKETS_SCHEMA).coalesce(1), f"{root}_buckets", version)
