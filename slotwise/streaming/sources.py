"""Stream readers and the micro-batch sink conventions.

Every stream job checkpoints its progress and state in its checkpoint
folder.  Outputs that a micro-batch writes are keyed by the batch id and
written with partition overwrite, so a micro-batch that Spark replays
after a failure rewrites the same rows instead of adding them twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise import schemas
from slotwise.sources.sinks import has_partitions, is_directory, path_exists, read_snapshot, snapshot_path


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None,
                 path: str | None = None) -> DataFrame:
    """Read table ``name`` as a stream of parquet files under its fixed schema.

    A table stored as a folder is watched for new files; a table stored as
    one file is read through a glob naming just that file.
    """
    target = path or os.path.join(root, f"{name}.parquet")
    if path_exists(spark, target) and not is_directory(spark, target):
        target = target[:-1] + "[" + target[-1] + "]"
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(target)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``, replacing a replay."""
    (df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """All batches' rows, or None while no batch has written any."""
    if not has_partitions(spark, path):
        return None
    df = spark.read.parquet(path)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return df


def write_state_snapshot(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write a complete result as the version named by the batch id."""
    df.write.mode("overwrite").parquet(snapshot_path(table_dir, int(batch_id) + 1))


def read_state_snapshot(spark: SparkSession, table_dir: str) -> DataFrame | None:
    return read_snapshot(spark, table_dir)


def run_until_caught_up(writer, checkpoint: str):
    """Start a query that processes all available input, then stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
