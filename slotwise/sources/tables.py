"""Read stored tables under their fixed schemas.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of parquet
files), or in several such folders: the stored rows of a site and what the
intake jobs have added since.  ``load_table`` checks the files' schema against the fixed one
before reading, so a missing column or a type that cannot be read as the
fixed type fails loudly instead of turning into NULLs.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise import schemas
from slotwise.sources.sinks import holds_data

# Source type -> fixed types it may be widened to without loss.
_WIDENINGS = {
    T.IntegerType(): (T.LongType(),),
    T.ShortType(): (T.IntegerType(), T.LongType()),
    T.ByteType(): (T.ShortType(), T.IntegerType(), T.LongType()),
}


class SchemaMismatch(ValueError):
    """A stored table cannot be read under its fixed schema."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def _readable(source: T.DataType, target: T.DataType) -> bool:
    if source == target:
        return True
    return target in _WIDENINGS.get(source, ())


def load_table(spark: SparkSession, name: str, root: str | Sequence[str],
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` with exactly its fixed columns.

    Given several folders, the table is the rows of all those that hold it.

    Raises ``SchemaMismatch`` on an absent column or an unreadable type and
    lets Spark's own error surface for a missing table.  Only the footer
    schema is inspected up front; the data itself is read lazily with column
    pruning and filter pushdown intact.
    """
    if not isinstance(root, str):
        holding = [r for r in root if holds_data(spark, table_path(r, name))] or list(root)[:1]
        return functools.reduce(DataFrame.unionAll, [load_table(spark, name, r, schema) for r in holding])
    fixed = schema or schemas.TABLES[name]
    path = table_path(root, name)
    raw = spark.read.parquet(path)
    found = {f.name: f.dataType for f in raw.schema.fields}
    problems = []
    for field in fixed.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _readable(found[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name} at {path}: " + "; ".join(problems))
    return raw.select([
        (F.col(f.name) if found[f.name] == f.dataType else F.col(f.name).cast(f.dataType)).alias(f.name)
        for f in fixed.fields
    ])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Shorthand for ``load_table`` with the argument order of path helpers."""
    return load_table(spark, name, root)
