"""Typed reads fail loudly; size-checked broadcasts fall back when too large."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from slotwise.functions.joins import checked_broadcast
from slotwise.sources.tables import SchemaMismatch, load_table


def test_missing_table_raises(spark, scratch_dir):
    with pytest.raises(Exception):
        load_table(spark, "appointments", scratch_dir).count()


def test_missing_column_and_bad_type_raise(spark, scratch_dir):
    pq.write_table(pa.table({"id": pa.array([1], pa.int64()), "date": pa.array(["2025-01-01"]),
                             "reason": pa.array(["x"])}), os.path.join(scratch_dir, "busy_dates.parquet"))
    with pytest.raises(SchemaMismatch) as err:
        load_table(spark, "busy_dates", scratch_dir)
    assert "missing column created_at" in str(err.value) and "column date is string" in str(err.value)


def test_int_widens_to_bigint(spark, scratch_dir):
    pq.write_table(pa.table({"chat_id": pa.array(["c1"])}), os.path.join(scratch_dir, "chat_recipients.parquet"))
    pq.write_table(pa.table({"appointment_id": pa.array([1], pa.int32()), "endpoint": pa.array(["e"]),
                             "http_code": pa.array([200], pa.int32()), "error": pa.array([""])}),
                   os.path.join(scratch_dir, "delivery_results.parquet"))
    df = load_table(spark, "delivery_results", scratch_dir)
    assert dict(df.dtypes)["appointment_id"] == "bigint"


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_checked_broadcast(spark):
    big = spark.range(0, 1000).withColumnRenamed("id", "k")
    small = spark.range(0, 10).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan(big.join(checked_broadcast(small, max_rows=100), "k"))
        assert "BroadcastHashJoin" not in plan(big.join(checked_broadcast(big, max_rows=100), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
