"""Approximate statistics with stated error bounds, for when exact answers cost
too much at full scale.

Each one aggregates fixed-size sketches: per-task summaries merge in the shuffle,
so memory and shuffle volume do not grow with the data.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weiscope.functions import month_labelled, utc_month_start


@month_labelled
def approx_monthly_active_senders(tx: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct senders per UTC month (HyperLogLog++; standard error
    `relative_sd`, so 5% is five standard errors at the default)."""
    return (
        tx.select("from_address", "block_timestamp")
        .where(F.col("block_timestamp").isNotNull())
        .groupBy(utc_month_start("block_timestamp").alias("month"))
        .agg(F.approx_count_distinct("from_address", rsd=relative_sd).cast("bigint").alias("senders_estimate"))
    )


@month_labelled
def approx_gas_price_quantiles(tx: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th percentile of gas price per UTC month; each is a
    price that occurs in the month, with rank error about n / `accuracy`."""
    q = F.percentile_approx("gas_price", [0.5, 0.9], accuracy)
    return (
        tx.select("gas_price", "block_timestamp")
        .where(F.col("gas_price").isNotNull() & F.col("block_timestamp").isNotNull())
        .groupBy(utc_month_start("block_timestamp").alias("month"))
        .agg(q.alias("_q"))
        .select("month", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_heavy_recipients(tx: DataFrame, min_share: float = 0.01, candidate_share: float = 0.009) -> DataFrame:
    """Recipients taking at least `min_share` of all transactions with a recipient.

    A frequent-items summary (at most 1 / `candidate_share` counters per task,
    merged into one list of the same bound) yields every address above
    `candidate_share` plus possibly a few others.  A second pass tags each row
    with its candidate (a broadcast of that bounded list) and counts per tag;
    the untagged group carries the rest, so the same pass gives the total.
    """
    named = tx.select("to_address").where(F.col("to_address").isNotNull())
    # The summary holds at most 1 / candidate_share entries, so its size is bounded by construction.
    candidates = F.broadcast(
        named.stat.freqItems(["to_address"], candidate_share).select(
            F.explode(F.col("to_address_freqItems")).alias("_candidate")
        )
    )
    per_tag = (
        named.join(candidates, F.col("to_address") == F.col("_candidate"), "left")
        .groupBy("_candidate")
        .agg(F.count(F.lit(1)).alias("tx_count_estimate"))
    )
    # One row per candidate plus one untagged row: a tiny table, summed in one task.
    with_total = per_tag.withColumn("_total", F.sum("tx_count_estimate").over(Window.partitionBy()))
    return with_total.where(
        F.col("_candidate").isNotNull() & (F.col("tx_count_estimate") >= F.col("_total") * F.lit(min_share))
    ).select(F.col("_candidate").alias("to_address"), "tx_count_estimate")
