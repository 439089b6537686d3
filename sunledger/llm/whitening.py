"""Whitening of embeddings: components without correlation, each of variance one.

Entries are put on an integer grid first, so sums and distances from the mean are
exact and don't depend on the order of the rows.  MLlib's distributed block
matrices do the algebra: the centred rows' scatter matrix is the product of their
transpose with themselves, and the rows are projected by one more product.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm.staging import staged

GRID, SHIFT = 1024, 100_000
COMPONENTS = 8
BLOCK_ROWS = 1024
LARGEST_ENTRY = float(1 << 40)


class Whitening(NamedTuple):
    """``rows``: the input's usable rows with ``deviation`` and ``whitened``; the rest describes the fit."""

    rows: DataFrame
    n: int
    eigenvalues: np.ndarray
    explained: np.ndarray


def grid_rows(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` has only finite entries, with ``x``, floor(1024 entry) + 100000 for each.

    Entries of 2^40 and more count as not finite.  If lengths differ, vectors of
    the most frequent length stay (of equally frequent ones, the longest).
    """
    bad = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= LARGEST_ENTRY))
    good = vectors.filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~F.coalesce(bad, F.lit(True)))
    common = good.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    good = good.filter(F.size("embedding") == (common["length"] if common else 0))
    return good.withColumn("x", F.transform("embedding", lambda c: F.floor(c.cast("double") * GRID).cast("long") + SHIFT))


def indexed(rows: DataFrame) -> DataFrame:
    """Write ``rows`` and number them from 0 without gaps, as ``index``; one count for each file split goes through the driver."""
    fixed = staged(rows.withColumn("at", F.monotonically_increasing_id()), "grid-vectors").withColumn("split", F.shiftright("at", 33).cast("int"))
    before, starts = 0, []
    for split, n in sorted(map(tuple, fixed.groupBy("split").count().collect())):
        starts.append((split, before - (split << 33)))
        before += n
    offsets = rows.sparkSession.createDataFrame(starts, "split int, offset long")
    return fixed.join(offsets, "split").withColumn("index", F.col("at") + F.col("offset")).drop("split", "at", "offset")


def _block_matrix(rows: DataFrame, n: int, size: int) -> BlockMatrix:
    """The ``centred`` arrays as a distributed matrix; rows stay in the JVM."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector("centred").alias("vector")), "vector")
    return IndexedRowMatrix(callMLlibFunc("createIndexedRowMatrix", vectors, n, size)).toBlockMatrix(BLOCK_ROWS, size)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """Transpose times matrix; the sum over row blocks is split, so that no task gathers them all."""
    left, right = matrix.transpose(), matrix
    splits = max(1, matrix.numRows() // BLOCK_ROWS // 16)
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Project the rows of ``vectors`` (column ``embedding``) on their principal components.

    Unusable vectors are left out, see ``grid_rows``.  ``deviation`` is the exact
    sum of (n x - S)^2 over the dimensions, S being the sum of x over all rows; it is
    NULL where a long can't hold it.  ``whitened`` has one value for each of the first
    ``components`` eigenvectors of the covariance (divisor n), by falling eigenvalue.
    Directions without variance have none, so equal rows, or a single one, give
    empty arrays.  Repeated rows and ids count as often as they occur.
    """
    rows = indexed(grid_rows(vectors))
    sums = {i: int(s) for i, s in rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(20,0)"))).collect()}
    n, size = rows.count(), len(sums)
    if not n:
        empty = rows.withColumns({"deviation": F.lit(0).cast("long"), "whitened": F.array().cast("array<double>")})
        return Whitening(empty.drop("index", "x"), 0, np.zeros(0), np.zeros(0))
    total = [sums[i] for i in range(size)]
    exact = F.array(*(F.lit(s if abs(s) < 1 << 63 else None).cast("long") for s in total))
    mean = F.array(*(F.lit(s / n) for s in total))
    apart = F.zip_with("x", exact, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(n)), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda sum_, d: F.try_add(sum_, F.try_multiply(d, d)))
    rows = rows.withColumns({"deviation": deviation, "centred": F.zip_with("x", mean, lambda x, m: x.cast("double") - m)})

    matrix = _block_matrix(rows, n, size)
    covariance = _scatter(matrix) / n
    values, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > max(values.max(), 0) * size * np.finfo(float).eps]
    explained = values[order] / max(np.trace(covariance), np.finfo(float).tiny)
    if not len(order):
        return Whitening(rows.withColumn("whitened", F.array().cast("array<double>")).drop("index", "x", "centred"), n, values[order], explained)

    whitener = directions[:, order] / np.sqrt(values[order])
    block = ((0, 0), DenseMatrix(size, len(order), whitener.ravel(order="F")))
    right = BlockMatrix(rows.sparkSession.sparkContext.parallelize([block], 1), size, len(order))
    projected = callMLlibFunc("getIndexedRows", matrix.multiply(right).toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    projected = MLUtils.convertVectorColumnsToML(projected, "vector").select("index", vector_to_array("vector").alias("whitened"))
    return Whitening(rows.drop("x", "centred").join(projected, "index").drop("index"), n, values[order], explained)


def identity_error(rows: DataFrame, components: int) -> float:
    """The largest absolute entry of the whitened rows' covariance minus the identity."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    entries = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j)) for i, j in pairs]
    return max(rows.agg(*entries).first()) if pairs else 0.0


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each usable vector of the corpus and each of its first eight components."""
    result = whiten(spark.read.parquet(f"{folder}/embeddings.parquet").select(F.col("vec_id").cast("long"), "embedding"))
    rows = staged(result.rows.drop("embedding"), "whitened-vectors")
    error = identity_error(rows, len(result.explained))
    explained = F.array(*map(F.lit, map(float, result.explained))).cast("array<double>")
    return rows.select("vec_id", F.lit(result.n).cast("long").alias("n"), "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        "deviation",
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
