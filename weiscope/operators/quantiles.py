"""Exact nearest-rank quantiles per group, without sending a group to one task.

The q-quantile of n sorted values is the value at 1-based position ceil(q * n),
never interpolated.  The computation is a distributed prefix sum:

1. count rows per (group, value), which collapses repeats before any shuffle;
2. range-partition those counts by (group, value), so each partition holds a
   contiguous, bounded slice of the sorted values and a large group spans many
   partitions;
3. total the counts per (group, partition) - a small table with at most one row
   per partition and group - and give every slice the number of rows of its group
   in earlier slices;
4. inside each slice, a running count plus that offset gives every value its
   global rank range, and the value whose range holds the target position is the
   quantile.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weiscope.checkpoints import checkpointed

# Rows per range partition of the (group, value) counts aimed at by default.
DEFAULT_ROWS_PER_SLICE = 2_000_000


def nearest_rank_quantiles(
    df: DataFrame,
    group_keys: list[str],
    value: str,
    quantiles: dict[str, float],
    slices: int | None = None,
) -> DataFrame:
    """One row per group with a column per entry of `quantiles` (name -> q).

    `slices` is the number of range partitions of the distinct (group, value)
    counts; by default Spark's shuffle partition count.
    """
    spark = df.sparkSession
    n_slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored, so that both uses below see the same slices.
    counts = checkpointed(
        df.where(F.col(value).isNotNull())
        .groupBy(*group_keys, value)
        .agg(F.count(F.lit(1)).alias("_n"))
        .repartitionByRange(n_slices, *group_keys, value)
        .withColumn("_slice", F.spark_partition_id())
    )
    per_slice = counts.groupBy(*group_keys, "_slice").agg(F.sum("_n").alias("_slice_n"))
    earlier = Window.partitionBy(*group_keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        *group_keys,
        "_slice",
        F.coalesce(F.sum("_slice_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_slice_n").over(Window.partitionBy(*group_keys)).alias("_total"),
    )
    in_slice = Window.partitionBy(*group_keys, "_slice").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = (
        counts.withColumn("_upto_in_slice", F.sum("_n").over(in_slice))
        .join(offsets, [*group_keys, "_slice"])
        .select(
            *group_keys,
            value,
            (F.col("_before") + F.col("_upto_in_slice")).alias("_upto"),
            (F.col("_before") + F.col("_upto_in_slice") - F.col("_n")).alias("_below"),
            "_total",
        )
    )
    aggs = []
    for name, q in quantiles.items():
        # An exact decimal q keeps ceil(q * n) exact (0.1 * 3 is not 0.3 in floating point).
        target = F.ceil(F.col("_total") * F.lit(Decimal(str(q))))
        # The value whose rank range (_below, _upto] holds the target position.
        hit = (F.col("_below") < target) & (F.col("_upto") >= target)
        aggs.append(F.max(F.when(hit, F.col(value))).alias(name))
    return ranked.groupBy(*group_keys).agg(*aggs)
