"""Sinks: appends, versioned snapshots and JSON lines.

Snapshots make whole-table rewrites safe: a job reads the current
version and writes the next one beside it, never overwriting what it is
reading.  A version is complete once Spark's ``_SUCCESS`` marker exists;
readers take the highest complete version.  Paths go through Hadoop's
file system API, so the same code works on local disk, HDFS or object
stores.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.session import checkpoint_root

VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def holds_data(spark: SparkSession, path: str) -> bool:
    """Whether a table is a file or a folder with more in it than markers."""
    return path_exists(spark, path) and (not is_directory(spark, path) or any(
        status.getPath().getName()[0] not in "_." for status in _listed(spark, path)))


def has_partitions(spark: SparkSession, path: str) -> bool:
    """Whether a partitioned table exists and holds rows; a write of no rows leaves a folder without partitions."""
    return is_directory(spark, path) and any(
        status.isDirectory() and "=" in status.getPath().getName() for status in _listed(spark, path))


def _listed(spark: SparkSession, path: str) -> list:
    fs, p = _fs(spark, path)
    return list(fs.listStatus(p))


def _versions(spark: SparkSession, table_dir: str, complete: bool = True) -> list[int]:
    if not path_exists(spark, table_dir):
        return []
    found = []
    for status in _listed(spark, table_dir):
        m = re.fullmatch(VERSION_PREFIX + r"(\d+)", status.getPath().getName())
        if m and (not complete or path_exists(spark, f"{status.getPath().toString()}/_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def latest_version(spark: SparkSession, table_dir: str) -> int | None:
    versions = _versions(spark, table_dir)
    return versions[-1] if versions else None


def snapshot_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/{VERSION_PREFIX}{version:08d}"


def write_snapshot(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the next version of the table; returns its path.

    What a failed run left of a version keeps its number and is never read.
    """
    path = snapshot_path(table_dir, max(_versions(df.sparkSession, table_dir, complete=False), default=0) + 1)
    df.write.mode("error").parquet(path)
    return path


def read_snapshot(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    """Current version of a snapshot table, or None when it has none yet."""
    version = latest_version(spark, table_dir)
    if version is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(snapshot_path(table_dir, version))


def publish_run(df: DataFrame, table_path: str, day_column: str) -> str | None:
    """Append ``df`` to a table as one run that readers see whole or not at all.

    The rows are written beside the table, partitioned by day, and moved into
    it in one step; a run that fails leaves the table as it was.  Rebalancing
    gives files of even size, whatever share of the rows one day holds.
    Returns the run's path, or None when there was no row to add.
    """
    spark = df.sparkSession
    run = str(uuid.uuid4())
    if holds_data(spark, table_path) and not (is_directory(spark, table_path) and all(
            status.getPath().getName().startswith(("run=", "_", ".")) for status in _listed(spark, table_path))):
        raise ValueError(f"{table_path} does not consist of runs; store into another folder and read both")
    folder, name = table_path.rstrip("/").rsplit("/", 1)
    staged = f"{folder}/_staged/{name}-{run}"
    df.hint("rebalance", day_column).write.partitionBy(day_column).parquet(staged)
    if not has_partitions(spark, staged):
        return None
    fs, target = _fs(spark, f"{table_path.rstrip('/')}/run={run}")
    fs.mkdirs(target.getParent())
    if not fs.rename(_fs(spark, staged)[1], target):
        raise OSError(f"could not move {staged} to {target}")
    return target.toString()


def append_run(df: DataFrame, table_path: str) -> str:
    """Append ``df`` to a table as its own ``run=<id>`` partition; returns that
    partition's path.  Runs never overwrite or mix with each other, and a
    job can read back exactly what it wrote."""
    path = f"{table_path.rstrip('/')}/run={uuid.uuid4().hex[:16]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and read it back.

    Later steps then read files that outlive any executor instead of
    computing the rows again. The folder is new for every call; it stays
    until whoever owns the checkpoint folder clears it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}


def json_line(df: DataFrame):
    """Column holding each row as one JSON object, NULL fields kept."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS)
