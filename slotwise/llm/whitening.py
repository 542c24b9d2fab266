"""Whiten embeddings: uncorrelated components of equal spread.

The centred vectors become the rows of a matrix in distributed blocks.
Multiplied with its own transpose it gives the scatter of the dimensions, a
matrix small enough to be decomposed on the driver; a second product projects
every row on the leading eigenvectors, each scaled to unit variance.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.sources.sinks import stored

COMPONENTS = 8
ROWS_PER_BLOCK = 1024
BLOCKS_PER_TASK = 16
# Eigenvalues below this part of the largest one are rounding noise.
FLAT = 1e-10


def usable(vector: Column) -> Column:
    """Whether a vector is there and all of its entries are finite numbers."""
    def finite(entry: Column) -> Column:
        return F.coalesce(F.abs(entry.cast("double")) < float("inf"), F.lit(False))    # NaN counts as the largest number

    return F.coalesce(F.forall(vector, finite), F.lit(False))


def _numbered(vectors: DataFrame) -> DataFrame:
    """``vectors`` with a gapless ``row`` number from 0.

    Rows are numbered within the files they are stored in; the files' row
    counts, one row each, give the offsets.
    """
    rows = stored(vectors.withColumn("place", F.monotonically_increasing_id()), "vectors")
    part = F.shiftright("place", 33)
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.min("place").alias("first")).select(
        "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("offset"))
    return rows.join(F.broadcast(offsets), part == F.col("part")).withColumn("row", F.col("place") + F.col("offset")).drop(
        "place", "part", "offset")


def _squared(matrix: BlockMatrix, width: int) -> np.ndarray:
    """The product of a tall matrix's transpose with the matrix, summed up over many tasks.

    Python's ``multiply`` has no argument for the number of parts that the
    rows are dealt to, and without it one task would get all of them.
    """
    parts = math.ceil(matrix.numRows() / (ROWS_PER_BLOCK * BLOCKS_PER_TASK))
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, width, width).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project every row of ``vectors`` (vec_id, vector) on the leading principal components.

    Returns vec_id, vector and ``whitened``, the array of the row's
    coordinates in units of their standard deviation, by falling variance;
    the signs are arbitrary but the same for all rows. Three columns describe
    the fit and are equal in all rows: ``n`` rows, the ``sums`` of each
    dimension (exact for whole numbers), each component's share of the
    variance (``explained``), and ``identity_error``, the largest entry by
    which the result's covariance differs from the identity matrix.

    Rows whose vector is null or holds a null or non-finite entry are left
    out, and so are vectors of another length than the commonest one. Equal
    and repeated rows count each time and get equal results; ids may be null
    or repeated. Components without variance are left out, so equal vectors
    alone give empty arrays, and an empty table gives an empty result. Other
    columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "vector").where(usable(F.col("vector")))
    whole = rows.schema["vector"].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    lengths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = lengths.width if lengths else 0
    rows = _numbered(rows.where(F.size("vector") == width))
    n = lengths["count"] if lengths else 0

    def described(found: DataFrame, sums: list, explained: np.ndarray, error: float) -> DataFrame:
        kind = "array<bigint>" if whole else "array<double>"
        return found.select("vec_id", "vector", "whitened", F.lit(n).cast("long").alias("n"), F.lit(sums).cast(kind).alias(
            "sums"), F.lit([float(x) for x in explained]).cast("array<double>").alias("explained"),
            F.lit(float(error)).alias("identity_error"))

    def without_components(sums: list) -> DataFrame:
        return described(rows.withColumn("whitened", F.array().cast("array<double>")), sums, np.empty(0), 0.0)

    if not width:
        return without_components([])
    # One number for each dimension.
    sums = [row.s for row in rows.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(
        F.sum("x").alias("s")).orderBy("i").collect()]
    means = F.array(*[F.lit(s / n) for s in sums])
    centred = rows.select("row", array_to_vector(F.zip_with("vector", means, lambda x, m: x - m)).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, width).toBlockMatrix(
        ROWS_PER_BLOCK, width)

    values, directions = np.linalg.eigh(_squared(matrix, width) / n)
    leading = [i for i in np.argsort(-values)[:components] if values[i] > FLAT * values.max()]
    if not leading:
        return without_components(sums)
    scaled = directions[:, leading] / np.sqrt(values[leading])
    scaled_block = ((0, 0), Matrices.dense(width, len(leading), scaled.ravel("F")))
    projected = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([scaled_block], 1), width, len(leading)))
    error = np.abs(_squared(projected, len(leading)) / n - np.eye(len(leading))).max()
    whitened = projected.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist())).toDF(
        "row long, whitened array<double>")
    return described(rows.join(whitened, "row"), sums, values[leading] / values.sum(), error)
