"""Whitening of vectors: principal components scaled to unit variance and zero covariance.

The vectors are rounded to whole multiples of 1/256, so that sums are exact. Each
distinct one counts once in the fit. Their centred rows form a distributed
block matrix. Its transpose times itself gives the scatter, whose size is that of
a vector squared, and a local decomposition of that gives the whitening matrix.
The same block matrix times the whitening matrix projects every row.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseVector
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRow, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.session import stored
from leadflow.sources.tables import read_table

#: Steps of a whole number in a vector's entries.
STEPS = 256
#: Components reported for each vector.
COMPONENTS = 4
#: Entries of this size or more are no embedding and could not be added up exactly.
TOO_LARGE = float(1 << 31)
#: Rows and columns in a block of a matrix: at most 8 MB.
BLOCK = 1024

RESULT = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def _usable(vector: Column) -> Column:
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < TOO_LARGE))
    return F.coalesce(sound & (F.size(vector) > 0), F.lit(False))


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``at``, which counts them from 0 without gaps, stored."""
    rows = stored(rows.withColumn("own", F.monotonically_increasing_id()), "numbered")
    # Such an id holds the partition above 33 bits, and the place in it below.
    part = F.shiftright("own", 33)
    sizes = sorted(tuple(r) for r in rows.groupBy(part.alias("part")).count().collect())
    before, starts = 0, []
    for number, size in sizes:
        starts.append((number, before))
        before += size
    starts = rows.sparkSession.createDataFrame(starts, "part long, before long")
    rows = rows.withColumn("part", part).join(starts, "part")
    return rows.withColumn("at", F.col("before") + F.col("own").bitwiseAND(F.lit((1 << 33) - 1))).drop("part", "own", "before")


def block_matrix(rows: DataFrame) -> BlockMatrix:
    """The rows (at, vector) of a matrix in blocks, where ``vector`` is an array of doubles."""
    rows = rows.select("at", array_to_vector("vector").alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(rows, "vector"))
    return matrix.toBlockMatrix(BLOCK, BLOCK).persist(StorageLevel.MEMORY_AND_DISK)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of ``matrix`` times itself.

    All of its blocks add up to the few of the result, so the product is split
    along the rows: no task gets more than its share of them.
    """
    shares = -(-matrix.numRows() // BLOCK)
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, shares)
    return BlockMatrix(product, BLOCK, BLOCK).toLocalMatrix().toArray()


def projected(matrix: BlockMatrix, onto: np.ndarray) -> BlockMatrix:
    """``matrix`` times the small matrix ``onto``."""
    spark = SparkSession.getActiveSession()
    rows = spark.sparkContext.parallelize([IndexedRow(i, DenseVector(row)) for i, row in enumerate(onto)])
    return matrix.multiply(IndexedRowMatrix(rows).toBlockMatrix(BLOCK, BLOCK))


def rows_of(matrix: BlockMatrix) -> DataFrame:
    """The rows (at, vector) of ``matrix``, made without Python."""
    rows = callMLlibFunc("getIndexedRows", matrix.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    rows = MLUtils.convertVectorColumnsToML(rows, "vector")
    return rows.select(F.col("index").alias("at"), vector_to_array("vector").alias("vector"))


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The leading whitened components of each row of ``vectors`` (vec_id, embedding).

    Entries c become x = floor(256 c). n is the number of distinct x vectors,
    deviation the exact sum of (n x - sum over them)^2, or null if that needs
    more than 64 bits, and explained the component's share of the variance.
    identity_error tells how far the covariance of the whitened vectors is from
    the identity. Rows are left out if their vector is null or empty, holds
    null, non-finite or huge entries, or has another length than most. A
    component without variance is null. Vectors with repeated ids all stay.
    """
    spark = vectors.sparkSession
    rows = vectors.where(_usable(F.col("embedding")))
    rounded = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS))
    rows = stored(rows.select(F.col("vec_id").cast("long"), rounded.alias("x")), "rounded")
    size = rows.agg(F.mode(F.size("x"), True)).first()[0]
    if size is None:
        return spark.createDataFrame([], RESULT)
    rows = rows.where(F.size("x") == size)
    fit = stored(numbered(rows.select("x").distinct()), "fit")
    n, *sums = fit.agg(F.count("*"), *[F.sum(F.col("x")[i]) for i in range(size)]).first()

    mean = F.array(*[F.lit(s / n) for s in sums])
    centred = block_matrix(fit.select("at", F.zip_with("x", mean, lambda x, m: x - m).alias("vector")))
    covariance = scatter(centred) / n
    total = float(np.trace(covariance))
    variance, directions = np.linalg.eigh(covariance)
    variance, directions = variance[::-1][:components], directions[:, ::-1][:, :components]
    real = variance > total * size * np.finfo(float).eps
    whitening = np.where(real, directions / np.sqrt(np.where(real, variance, 1.0)), 0.0)
    white = projected(centred, whitening).persist(StorageLevel.MEMORY_AND_DISK)
    error = np.abs(scatter(white) / n - np.diag(real.astype(float))).max()
    places = stored(rows_of(white), "whitened")
    for matrix in (centred, white):
        matrix.blocks.unpersist()

    gaps = F.zip_with("x", F.array(*map(F.lit, sums)), lambda x, s: F.try_subtract(F.try_multiply(F.lit(n), x), s))
    deviation = F.aggregate(gaps, F.lit(0).cast("long"), lambda a, gap: F.try_add(a, F.try_multiply(gap, gap)))
    found = fit.join(places, "at").select("x", deviation.alias("deviation"), F.col("vector").alias("white"))
    share = [float(v) / total if total else 0.0 for v in np.maximum(variance, 0.0)]
    each = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("component"),
                (F.col("white")[i] if real[i] else F.lit(None).cast("double")).alias("whitened"),
                F.lit(share[i]).alias("explained"),
            )
            for i in range(len(variance))
        ]
    )
    result = rows.join(found, "x").select("vec_id", "deviation", F.inline(each))
    return result.select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whitened components of every vector in the embeddings table."""
    return whitened_vectors(read_table(spark, sf_dir, "embeddings"))
