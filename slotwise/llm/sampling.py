"""Bounded, repeatable samples of rows to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.joins import checked_broadcast
from slotwise.sources.sinks import stored

# Hashes that pass beyond four times the wanted number, so that small samples fill up too.
SPARE = 40


def sample_per_group(rows: DataFrame, group: str, size: int, *by: Column | str) -> DataFrame:
    """At most ``size`` rows of every value of ``group``, the same ones on every run.

    Rows are ranked by a hash of ``by``. Only those with the least hashes get
    there: how many different ones a group has is estimated first, and
    about ``4 * size`` of them pass, however many rows and tasks there are.
    Rows without a ``group`` are left out.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*by))
    shares = hashed.where(F.col(group).isNotNull()).groupBy(group).agg(
        ((4 * size + SPARE) / F.approx_count_distinct("_hash", 0.02)).alias("_share"))
    near = hashed.join(checked_broadcast(stored(shares, "sample-shares")), group).where(F.col("_hash") / 2.0**64 + 0.5 <= F.col("_share"))
    order = Window.partitionBy(group).orderBy("_hash", *by)
    return near.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= size).select(*rows.columns)
