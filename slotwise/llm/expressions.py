"""Column expressions over arrays that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]"
_BLOCK = 1000


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` names it.

    An array that a lambda refers to would otherwise be computed again for
    every element.
    """
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words between blanks, an empty array for null or blank text."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, BLANK + "+")).otherwise(F.array().cast("array<string>"))


def running_totals(numbers: Column) -> Column:
    """The sum of all earlier numbers, for every element of an array of longs.

    Appending to an array copies it, so totals are built in blocks and the
    blocks' own totals added afterwards; long arrays stay cheap.
    """
    start = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<bigint>").alias("before"))

    def totals(values: Column) -> Column:
        return F.aggregate(values, start, lambda s, x: F.struct(
            (s["sum"] + x).alias("sum"), F.concat(s["before"], F.array(s["sum"])).alias("before")))

    def joined(blocks: Column) -> Column:
        return let(totals(F.transform(blocks, lambda b: b["sum"]))["before"], lambda offsets: F.flatten(
            F.transform(blocks, lambda b, i: F.transform(b["before"], lambda x: x + F.get(offsets, i)))))

    return let(numbers, lambda all_: F.when(F.size(all_) == 0, F.array().cast("array<bigint>")).otherwise(let(
        F.transform(F.sequence(F.lit(1), F.size(all_), F.lit(_BLOCK)), lambda at: totals(F.slice(all_, at, _BLOCK))),
        joined)))
