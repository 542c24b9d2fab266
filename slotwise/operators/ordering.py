"""Consecutive numbering of rows in a global order, without a global window.

A ``row_number()`` over the whole table runs in one task.  Instead the
rows are range-partitioned on the order key (the range partitioner splits
even a single hot timestamp, because the key ends in a unique column),
sorted within partitions, and tagged with Spark's partition-local
position.  Per-partition counts (one row per partition) give each
partition's offset.  The tagged rows are checkpointed to the shared
checkpoint folder first, so counting and numbering see the very same
rows even if an executor is lost and tasks are retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.session import checkpoint_root

_POS_BITS = 33  # monotonically_increasing_id keeps the in-partition position in the low 33 bits


def number_rows(df: DataFrame, order_by: list[str] | tuple[str, ...] | None, base: Column | int = 0,
                name: str = "id") -> DataFrame:
    """Add ``name`` = base + 1, base + 2, ... following ``order_by``.

    ``order_by`` should end in a unique column so the order is total.
    With ``order_by=None`` rows are numbered in their current order
    (partition by partition), as for an already sorted result.
    ``base`` may be a one-row column expression such as a maximum.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    staged = df
    if order_by:
        staged = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    tagged = staged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _POS_BITS)
    pos = F.col("_mid").bitwiseAND((1 << _POS_BITS) - 1)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the window and the broadcast are bounded by the
    # partition count, not by the data.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    if isinstance(base, Column):
        base_col = base
    else:
        base_col = F.lit(int(base))
    numbered = (tagged.join(F.broadcast(offsets), part == F.col("_part"))
                .withColumn(name, (base_col + F.col("_off") + pos + 1).cast("bigint")))
    return numbered.drop("_mid", "_part", "_off")


def max_id(existing: DataFrame, column: str = "id") -> DataFrame:
    """One-row frame ``_base`` = largest existing id, 0 when empty."""
    return existing.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint").alias("_base"))


def number_after(df: DataFrame, existing: DataFrame, order_by, name: str = "id",
                 column: str = "id") -> DataFrame:
    """Number rows consecutively above the largest id of ``existing``."""
    with_base = df.crossJoin(F.broadcast(max_id(existing, column)))
    return number_rows(with_base, order_by, F.col("_base"), name).drop("_base")


def flag_recent_repeat(df: DataFrame, keys: list, ts: str, tie: str, seconds: int,
                       name: str = "repeat") -> DataFrame:
    """Add ``name``: true when another row with equal ``keys`` came at most
    ``seconds`` before this one (earlier: smaller (``ts``, ``tie``)).

    No pairs, and no window over a key's rows: time is cut into buckets ``seconds``
    wide, so any such predecessor lies in the row's own bucket or the one
    before.  One aggregate per (keys, bucket) - the first row and the
    latest time - combines map-side, a window over a key's buckets looks at
    the one before, and each row then joins its own and the
    previous bucket's single summary row on equal keys.  A key holding a
    large share of the rows is spread over its buckets and tasks.
    ``keys`` are column names or (expression, name) pairs.
    """
    width = int(seconds) * 1_000_000
    if width < 1:
        raise ValueError("seconds must be at least 1")
    key_cols, key_names = [], []
    for k in keys:
        if isinstance(k, tuple):
            key_cols.append(k[0].alias(k[1]))
            key_names.append(k[1])
        else:
            key_cols.append(F.col(k))
            key_names.append(k)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col(ts))
    keyed = df.select("*", *[c for c, n in zip(key_cols, key_names) if n not in df.columns],
                      micros.alias("_us"), F.floor(micros / width).alias("_bucket"))
    on = key_names + ["_bucket"]
    groups = keyed.groupBy(*on).agg(F.min(F.struct("_us", F.col(tie).alias("_tie"))).alias("_first"),
                                    F.max("_us").alias("_last"))
    # The summary has one row per (keys, bucket); the previous bucket's
    # latest time comes from a lag over those rows, kept only when that
    # row is the directly preceding bucket.
    order = Window.partitionBy(*key_names).orderBy("_bucket")
    summary = groups.select(
        *on, "_first",
        F.when(F.lag("_bucket").over(order) == F.col("_bucket") - 1, F.lag("_last").over(order))
        .alias("_prev_last"))
    flagged = keyed.join(summary, on)
    repeat = ((F.struct("_us", F.col(tie).alias("_tie")) > F.col("_first"))
              | (F.col("_prev_last").isNotNull() & (F.col("_us") - F.col("_prev_last") <= width)))
    extra = [n for n in key_names if n not in df.columns]
    return flagged.withColumn(name, repeat).drop("_us", "_bucket", "_first", "_prev_last", *extra)


def with_neighbour(df: DataFrame, key: str, at: str, values: list[str], name: str, after: bool = False,
                   tie: str | None = None) -> DataFrame:
    """Add ``name``: a struct with the ``values`` of the row of equal ``key`` next
    before (or ``after``) this one in ``at``, NULL where there is none.

    ``at`` is a time; where it may repeat within a key, ``tie`` decides.  Rows without a key or a
    time are left out.  One window sorts a day of a key at a time; the first row of a day carries
    the values of its last one, which a second window over these first rows hands to the next day.
    A key with very many rows is spread over its days, and ``df`` is read once.
    """
    def ordered(*columns: str) -> list[Column]:
        return [F.desc(c) if after else F.asc(c) for c in columns]

    day = Window.partitionBy("_day", key).orderBy(*ordered(at, tie) if tie else ordered(at))
    whole_day = day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = df.where(F.col(key).isNotNull() & F.col(at).isNotNull()).withColumn("_day", F.to_date(at)).select(
        "*", F.when(F.lag(F.lit(True)).over(day), F.col("_day")).alias("_within"),
        F.struct(*[F.lag(v).over(day).alias(v) for v in values]).alias("_same_day"),
        F.struct(*[F.last(v).over(whole_day).alias(v) for v in values]).alias("_edge"))
    # ``_within`` is NULL for the first row of a day; the others have their neighbour and stay spread.
    first = F.col("_within").isNull()
    other_day = F.lag(name).over(Window.partitionBy("_within", key).orderBy(*ordered(at)))
    return (rows.withColumn(name, F.when(first, F.col("_edge")).otherwise(F.col("_same_day")))
            .withColumn(name, F.when(first, other_day).otherwise(F.col(name)))
            .drop("_day", "_within", "_same_day", "_edge"))
