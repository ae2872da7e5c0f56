"""Whitening vectors: uncorrelated components of equal variance.

Centred vectors become the rows of a distributed block matrix.  Its transpose times itself
gives the scatter matrix, whose eigenvectors are found on the driver (it has one row and
column per dimension), and a second product projects all rows onto the components.
"""

from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weiscope.llm.tables import stored

ROWS_PER_BLOCK = 4096
BLOCKS_PER_TASK = 8
NO_VARIANCE = 1e-12  # components with less than this share of the variance are left out


class Whitening(NamedTuple):
    """`rows`: each vector's `vec_id`, `values`, `deviation` and `whitened` components."""

    rows: DataFrame
    n: int
    explained: list[float]  # share of the variance, by component
    identity_error: float  # largest difference of the whitened covariance from the identity


def _numbered(vectors: DataFrame) -> DataFrame:
    """Stored rows with an `index` from 0 without gaps, as rows of a matrix need it."""
    rows = stored(vectors.withColumn("_id", F.monotonically_increasing_id()), "vectors")
    part = F.shiftright("_id", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task that wrote the vectors.
    starts = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.col("start") + F.col("_id") - F.shiftleft("part", 33)
    return rows.withColumn("part", part).join(F.broadcast(starts), "part").withColumn("index", place).drop("_id", "part", "start")


def _matrix(rows: DataFrame, values: Column, size: int) -> BlockMatrix:
    """Block matrix with the arrays `values` as rows, at their `index`."""
    vectors = rows.select("index", array_to_vector(values).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector")).toBlockMatrix(ROWS_PER_BLOCK, size)


def _covariance(centred: BlockMatrix, n: int) -> np.ndarray:
    """Transpose times matrix, by `n`.

    The result is a single block.  The Scala method can share the products that add up to it
    among tasks; its Python wrapper leaves that out, so it is called directly.
    """
    tasks = -(-centred.numRowBlocks // BLOCKS_PER_TASK)
    scatter = centred.transpose()._java_matrix_wrapper.call("multiply", centred._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(scatter, centred.colsPerBlock, centred.colsPerBlock).toLocalMatrix().toArray() / n


def _column_sums(rows: DataFrame, column: str, size: int) -> list:
    sums = rows.agg(*[F.sum(F.col(column)[i]).alias(str(i)) for i in range(size)]).first()
    return list(sums)


def _literals(values: list, type_name: str) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast(f"array<{type_name}>")


def usable(vector: Column) -> Column:
    """True for a vector that is not null or empty and has only finite entries."""
    fine = F.forall(vector, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) != float("inf")), F.lit(False)))
    return vector.isNotNull() & (F.size(vector) > 0) & fine


def whiten(vectors: DataFrame, components: int, values: Column | None = None) -> Whitening:
    """Project all vectors onto their first `components` principal components, each scaled to
    variance 1.

    `vectors` needs `vec_id` and `embedding`; other columns are ignored.  `values` is an array of
    whole numbers made of the vector, by default the entries in steps of 1/1024.  Rows whose
    vector is null, empty or holds null or non-finite entries are left out, and so are those
    of another length than most (of the longest, if equally many).  Repeated rows count each time.
    Components without variance are left out, so equal vectors, or a single one, have none.
    `deviation` is the exact sum over the dimensions of (n * value - sum of all values) squared.
    """
    if values is None:
        values = F.transform("embedding", lambda v: F.floor(1024 * v.cast("double")))
    fit = vectors.where(usable(F.col("embedding"))).select("vec_id", values.alias("values"))
    lengths = fit.groupBy(F.size("values").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size"))
    common = lengths.first()
    if common is None:
        empty = fit.select("vec_id", "values", F.lit(0).cast("decimal(38,0)").alias("deviation"), F.array().cast("array<double>").alias("whitened"))
        return Whitening(empty, 0, [], 0.0)
    size, n = common["size"], common["n"]
    rows = _numbered(fit.where(F.size("values") == size))
    sums = _column_sums(rows, "values", size)

    centred = F.zip_with("values", _literals([s / n for s in sums], "double"), lambda v, mean: v - mean)
    matrix = _matrix(rows, centred, size)
    variances, vectors_by_column = np.linalg.eigh(_covariance(matrix, n))
    total = float(variances.sum())
    kept = [i for i in range(size - 1, -1, -1)[:components] if variances[i] > NO_VARIANCE * max(total, 1e-300)]

    apart = F.zip_with("values", _literals(sums, "bigint"), lambda v, s: (n * v - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda so_far, d: (so_far + d * d).cast("decimal(38,0)"))
    plain = rows.select("index", "vec_id", "values", deviation.alias("deviation"))
    if not kept:
        return Whitening(plain.drop("index").withColumn("whitened", F.array().cast("array<double>")), n, [], 0.0)
    scaled = vectors_by_column[:, kept] / np.sqrt(variances[kept])
    block = ((0, 0), Matrices.dense(size, len(kept), scaled.ravel(order="F").tolist()))
    projected = matrix.multiply(BlockMatrix(vectors.sparkSession.sparkContext.parallelize([block], 1), size, len(kept)))
    by_index = projected.toIndexedRowMatrix().rows.map(lambda r: (int(r.index), r.vector.toArray().tolist()))
    whitened = stored(vectors.sparkSession.createDataFrame(by_index, "index long, whitened array<double>"), "whitened")

    means = [s / n for s in _column_sums(whitened, "whitened", len(kept))]
    again = F.zip_with("whitened", _literals(means, "double"), lambda v, mean: v - mean)
    error = np.abs(_covariance(_matrix(whitened, again, len(kept)), n) - np.eye(len(kept))).max()
    return Whitening(plain.join(whitened, "index").drop("index"), n, [float(variances[i]) / total for i in kept], float(error))
