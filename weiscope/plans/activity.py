"""Chain activity over time: counts, value moved, gas prices and addresses per
UTC month or day.

The monthly and daily series are one scan of the transactions plus a grouped
aggregation on a month-start date or a day; each task pre-aggregates its rows,
so the shuffle carries a handful of partial rows per task, and the 'yyyy-MM'
label is formatted only for the aggregated rows.  Address-level jobs (activity
spans, new addresses, role mix, revivals) see each transaction once per side and
aggregate per address, which partial aggregation keeps skew-free.  Sums of
amounts are exact DECIMAL(38,0); means divide the exact sum by the count at the
end.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weiscope.functions import (
    exact_mean,
    exact_sum,
    floor_div,
    month_labelled,
    utc_day,
    utc_month_start,
)
from weiscope.operators.quantiles import nearest_rank_quantiles
from weiscope.schemas import WEI


def _ts():
    return F.col("block_timestamp")


def _with_month(tx: DataFrame) -> DataFrame:
    return tx.where(_ts().isNotNull()).withColumn("month", utc_month_start(_ts()))


@month_labelled
def monthly_transaction_count(tx: DataFrame) -> DataFrame:
    """Transactions per UTC month; rows without a timestamp are left out, repeats count."""
    return (
        _with_month(tx.select("block_timestamp"))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("tx_count"))
    )


MONTHLY_TRANSACTION_COUNT_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, count(*) AS tx_count
FROM transactions WHERE block_timestamp IS NOT NULL GROUP BY 1
"""


@month_labelled
def monthly_average_value(tx: DataFrame) -> DataFrame:
    """Mean value per transaction and UTC month, zero values included."""
    return (
        _with_month(tx.select("value", "block_timestamp").where(F.col("value").isNotNull()))
        .groupBy("month")
        .agg(F.sum("value").alias("_total"), F.count(F.lit(1)).alias("_n"))
        .select("month", exact_mean("_total", "_n").alias("avg_value"))
    )


MONTHLY_AVERAGE_VALUE_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month,
       CAST(CAST(sum(value) AS VARCHAR) AS DOUBLE) / count(*) AS avg_value
FROM transactions WHERE value IS NOT NULL AND block_timestamp IS NOT NULL GROUP BY 1
"""


@month_labelled
def monthly_total_value(tx: DataFrame) -> DataFrame:
    """Exact value moved and number of valued transactions per UTC month."""
    return (
        _with_month(tx.select("value", "block_timestamp").where(F.col("value").isNotNull()))
        .groupBy("month")
        .agg(F.sum("value").alias("total_value"), F.count(F.lit(1)).alias("tx_count"))
    )


MONTHLY_TOTAL_VALUE_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month,
       sum(value) AS total_value, count(*) AS tx_count
FROM transactions WHERE value IS NOT NULL AND block_timestamp IS NOT NULL GROUP BY 1
"""


@month_labelled
def monthly_average_gas_price(tx: DataFrame) -> DataFrame:
    """Unweighted mean gas price per UTC month, fraction kept."""
    return (
        _with_month(tx.select("gas_price", "block_timestamp").where(F.col("gas_price").isNotNull()))
        .groupBy("month")
        .agg(exact_sum("gas_price").alias("_total"), F.count(F.lit(1)).alias("_n"))
        .select("month", exact_mean("_total", "_n").alias("avg_gas_price"))
    )


MONTHLY_AVERAGE_GAS_PRICE_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month,
       CAST(CAST(sum(gas_price) AS VARCHAR) AS DOUBLE) / count(*) AS avg_gas_price
FROM transactions WHERE gas_price IS NOT NULL AND block_timestamp IS NOT NULL GROUP BY 1
"""


@month_labelled
def monthly_overview(tx: DataFrame) -> DataFrame:
    """Count, mean value and mean gas price per UTC month in a single pass."""
    return (
        _with_month(tx.select("value", "gas_price", "block_timestamp"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.sum("value").alias("_value"),
            F.count("value").alias("_nv"),
            exact_sum("gas_price").alias("_gas_price"),
            F.count("gas_price").alias("_ng"),
        )
        .select(
            "month",
            "tx_count",
            exact_mean("_value", "_nv").alias("avg_value"),
            exact_mean("_gas_price", "_ng").alias("avg_gas_price"),
        )
    )


MONTHLY_OVERVIEW_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, count(*) AS tx_count,
       CAST(CAST(sum(value) AS VARCHAR) AS DOUBLE) / count(value) AS avg_value,
       CAST(CAST(sum(gas_price) AS VARCHAR) AS DOUBLE) / count(gas_price) AS avg_gas_price
FROM transactions WHERE block_timestamp IS NOT NULL GROUP BY 1
"""


def daily_transaction_count(tx: DataFrame) -> DataFrame:
    """Transactions per UTC day."""
    return (
        tx.select("block_timestamp")
        .where(_ts().isNotNull())
        .groupBy(utc_day(_ts()).alias("day"))
        .agg(F.count(F.lit(1)).alias("tx_count"))
    )


DAILY_TRANSACTION_COUNT_SQL = """
SELECT CAST(make_timestamp(block_timestamp * 1000000) AS DATE) AS day, count(*) AS tx_count
FROM transactions WHERE block_timestamp IS NOT NULL GROUP BY 1
"""


def daily_average_gas_price(tx: DataFrame) -> DataFrame:
    """Floored mean gas price and row count per UTC day."""
    return (
        tx.select("gas_price", "block_timestamp")
        .where(_ts().isNotNull() & F.col("gas_price").isNotNull())
        .groupBy(utc_day(_ts()).alias("day"))
        .agg(exact_sum("gas_price").alias("_total"), F.count(F.lit(1)).alias("tx_count"))
        .select("day", floor_div("_total", "tx_count").alias("avg_gas_price"), "tx_count")
    )


DAILY_AVERAGE_GAS_PRICE_SQL = """
SELECT CAST(make_timestamp(block_timestamp * 1000000) AS DATE) AS day,
       CAST(CAST(sum(gas_price) AS HUGEINT) // count(*) AS BIGINT) AS avg_gas_price, count(*) AS tx_count
FROM transactions WHERE gas_price IS NOT NULL AND block_timestamp IS NOT NULL GROUP BY 1
"""


@month_labelled
def monthly_gas_price_quantiles(tx: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of gas price per UTC month."""
    prices = _with_month(
        tx.select("gas_price", "block_timestamp").where(F.col("gas_price").isNotNull())
    ).select("month", "gas_price")
    return nearest_rank_quantiles(prices, ["month"], "gas_price", {"p50": 0.5, "p90": 0.9})


MONTHLY_GAS_PRICE_QUANTILES_SQL = """
WITH p AS (
  SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, gas_price,
         row_number() OVER (PARTITION BY strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m')
                            ORDER BY gas_price) AS pos,
         count(*) OVER (PARTITION BY strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m')) AS n
  FROM transactions WHERE gas_price IS NOT NULL AND block_timestamp IS NOT NULL)
SELECT month, max(CASE WHEN pos = CAST(ceil(n * 0.5) AS BIGINT) THEN gas_price END) AS p50,
       max(CASE WHEN pos = CAST(ceil(n * 0.9) AS BIGINT) THEN gas_price END) AS p90
FROM p GROUP BY month
"""


def _address_sides(tx: DataFrame) -> DataFrame:
    """One row per (transaction, side): the sender side and the recipient side,
    with flags telling which side the address was on."""
    return tx.select(
        "block_timestamp",
        F.explode(
            F.array(
                F.struct(F.col("from_address").alias("address"), F.lit(1).alias("sent"), F.lit(0).alias("received")),
                F.struct(F.col("to_address").alias("address"), F.lit(0).alias("sent"), F.lit(1).alias("received")),
            )
        ).alias("side"),
    ).select("block_timestamp", "side.*")


@month_labelled
def monthly_active_addresses(tx: DataFrame) -> DataFrame:
    """Exact distinct senders and distinct non-null recipients per UTC month.

    The two distinct counts share one shuffle: rows are first reduced to distinct
    (month, side, address) triples, hashed on all three, so a busy address or a
    busy month does not concentrate in one task.
    """
    sides = _address_sides(tx.select("from_address", "to_address", "block_timestamp").where(_ts().isNotNull()))
    return (
        sides.where(F.col("address").isNotNull())
        .select(utc_month_start(_ts()).alias("month"), "address", "sent")
        .distinct()
        .groupBy("month")
        .agg(
            F.count(F.when(F.col("sent") == 1, 1)).alias("senders"),
            F.count(F.when(F.col("sent") == 0, 1)).alias("recipients"),
        )
    )


MONTHLY_ACTIVE_ADDRESSES_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month,
       count(DISTINCT from_address) AS senders, count(DISTINCT to_address) AS recipients
FROM transactions WHERE block_timestamp IS NOT NULL GROUP BY 1
"""


def _named_address_sides(tx: DataFrame) -> DataFrame:
    return _address_sides(tx.select("from_address", "to_address", "block_timestamp")).where(
        F.col("address").isNotNull() & (F.col("address") != "")
    )


def address_activity_span(tx: DataFrame) -> DataFrame:
    """Per address: first and last active time and transactions sent and received."""
    return _named_address_sides(tx).groupBy("address").agg(
        F.min("block_timestamp").alias("first_seen"),
        F.max("block_timestamp").alias("last_seen"),
        F.sum("sent").cast("bigint").alias("sent"),
        F.sum("received").cast("bigint").alias("received"),
    )


ADDRESS_ACTIVITY_SPAN_SQL = """
WITH s AS (
  SELECT from_address AS address, block_timestamp, 1 AS sent, 0 AS received FROM transactions
  UNION ALL
  SELECT to_address, block_timestamp, 0, 1 FROM transactions)
SELECT address, min(block_timestamp) AS first_seen, max(block_timestamp) AS last_seen,
       CAST(sum(sent) AS BIGINT) AS sent, CAST(sum(received) AS BIGINT) AS received
FROM s WHERE address IS NOT NULL AND address <> '' GROUP BY address
"""


@month_labelled
def monthly_new_addresses(tx: DataFrame) -> DataFrame:
    """Addresses seen for the first time, per UTC month of their first timestamp."""
    first = (
        _named_address_sides(tx)
        .groupBy("address")
        .agg(F.min("block_timestamp").alias("first_seen"))
        .where(F.col("first_seen").isNotNull())
    )
    return first.groupBy(utc_month_start("first_seen").alias("month")).agg(
        F.count(F.lit(1)).alias("new_addresses")
    )


MONTHLY_NEW_ADDRESSES_SQL = """
WITH s AS (
  SELECT from_address AS address, block_timestamp FROM transactions
  UNION ALL SELECT to_address, block_timestamp FROM transactions),
f AS (SELECT address, min(block_timestamp) AS first_seen FROM s
      WHERE address IS NOT NULL AND address <> '' GROUP BY address)
SELECT strftime(make_timestamp(first_seen * 1000000), '%Y-%m') AS month, count(*) AS new_addresses
FROM f WHERE first_seen IS NOT NULL GROUP BY 1
"""


@month_labelled
def monthly_fee_ceiling(tx: DataFrame) -> DataFrame:
    """Per UTC month, the exact sum of gas allowance times gas price: the most
    that senders offered to pay miners (the export has no gas actually used per
    transaction, so this is an upper bound on fees).  The product of two longs can
    exceed 64 bits, so it is formed and summed as DECIMAL(38,0)."""
    return (
        _with_month(tx.select("gas", "gas_price", "block_timestamp"))
        .where(F.col("gas").isNotNull() & F.col("gas_price").isNotNull())
        .groupBy("month")
        .agg(
            F.sum(F.col("gas").cast(WEI) * F.col("gas_price").cast(WEI)).alias("fee_ceiling"),
            F.count(F.lit(1)).alias("tx_count"),
        )
    )


MONTHLY_FEE_CEILING_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month,
       sum(CAST(gas AS DECIMAL(38,0)) * CAST(gas_price AS DECIMAL(38,0)))::DECIMAL(38,0) AS fee_ceiling,
       count(*) AS tx_count
FROM transactions WHERE block_timestamp IS NOT NULL AND gas IS NOT NULL AND gas_price IS NOT NULL GROUP BY 1
"""


@month_labelled
def address_role_mix(tx: DataFrame) -> DataFrame:
    """Per UTC month, how many active addresses only sent, only received, or did
    both (addresses verbatim; empty and null recipients are not addresses)."""
    sides = _named_address_sides(tx.where(_ts().isNotNull())).select(
        utc_month_start("block_timestamp").alias("month"), "address", "sent", "received"
    )
    roles = sides.groupBy("month", "address").agg(
        F.max("sent").alias("_sent"), F.max("received").alias("_received")
    )
    return roles.groupBy("month").agg(
        F.count(F.when((F.col("_sent") == 1) & (F.col("_received") == 0), 1)).alias("only_sending"),
        F.count(F.when((F.col("_sent") == 0) & (F.col("_received") == 1), 1)).alias("only_receiving"),
        F.count(F.when((F.col("_sent") == 1) & (F.col("_received") == 1), 1)).alias("both"),
    )


ADDRESS_ROLE_MIX_SQL = """
WITH s AS (
  SELECT block_timestamp, from_address AS address, 1 AS sent, 0 AS received FROM transactions
  UNION ALL SELECT block_timestamp, to_address, 0, 1 FROM transactions),
r AS (
  SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, address,
         max(sent) AS s, max(received) AS r
  FROM s WHERE block_timestamp IS NOT NULL AND address IS NOT NULL AND address <> '' GROUP BY 1, 2)
SELECT month, count(*) FILTER (WHERE s = 1 AND r = 0) AS only_sending,
       count(*) FILTER (WHERE s = 0 AND r = 1) AS only_receiving,
       count(*) FILTER (WHERE s = 1 AND r = 1) AS both
FROM r GROUP BY month
"""


@month_labelled
def dormant_address_revival(tx: DataFrame, dormant_days: int = 180) -> DataFrame:
    """Addresses that become active again after at least `dormant_days` quiet
    days, per UTC month of the return: revivals, distinct revived addresses, and
    the mean length of the quiet spell in days.

    Activity is reduced to distinct (address, day) pairs first, so the per-address
    ordering sees at most one row per calendar day, however busy the address is.
    """
    days = (
        _named_address_sides(tx.where(_ts().isNotNull()))
        .select("address", utc_day("block_timestamp").alias("day"))
        .distinct()
    )
    ordered = Window.partitionBy("address").orderBy("day")
    gaps = days.select("address", "day", F.datediff("day", F.lag("day").over(ordered)).alias("_quiet"))
    revivals = gaps.where(F.col("_quiet") >= dormant_days)
    return revivals.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("revivals"),
        F.countDistinct("address").alias("addresses"),
        F.avg(F.col("_quiet").cast("double")).alias("avg_quiet_days"),
    )


DORMANT_ADDRESS_REVIVAL_SQL = """
WITH s AS (
  SELECT from_address AS address, block_timestamp FROM transactions
  UNION ALL SELECT to_address, block_timestamp FROM transactions),
d AS (SELECT DISTINCT address, CAST(make_timestamp(block_timestamp * 1000000) AS DATE) AS day
      FROM s WHERE address IS NOT NULL AND address <> '' AND block_timestamp IS NOT NULL),
g AS (SELECT address, day, day - lag(day) OVER (PARTITION BY address ORDER BY day) AS quiet FROM d)
SELECT strftime(day, '%Y-%m') AS month, count(*) AS revivals, count(DISTINCT address) AS addresses,
       avg(CAST(quiet AS DOUBLE)) AS avg_quiet_days
FROM g WHERE quiet >= 180 GROUP BY 1
"""


def hourly_gas_price_profile(tx: DataFrame) -> DataFrame:
    """Transactions and mean gas price per UTC hour of the day (0-23), over the
    whole history: when gas is cheapest."""
    hour = F.pmod(F.floor(_ts() / 3600), F.lit(24)).cast("int")
    return (
        tx.select("gas_price", "block_timestamp")
        .where(_ts().isNotNull() & F.col("gas_price").isNotNull())
        .groupBy(hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("tx_count"), exact_sum("gas_price").alias("_total"))
        .select("hour", "tx_count", exact_mean("_total", "tx_count").alias("avg_gas_price"))
    )


HOURLY_GAS_PRICE_PROFILE_SQL = """
SELECT CAST(((block_timestamp // 3600) % 24 + 24) % 24 AS INTEGER) AS hour, count(*) AS tx_count,
       CAST(CAST(sum(gas_price) AS VARCHAR) AS DOUBLE) / count(*) AS avg_gas_price
FROM transactions WHERE block_timestamp IS NOT NULL AND gas_price IS NOT NULL GROUP BY 1
"""

# Value bands in wei: 0.01, 1 and 100 ether (1 ether is 10**18 wei).
VALUE_BAND_LIMITS = (10**16, 10**18, 10**20)


@month_labelled
def monthly_value_bands(tx: DataFrame) -> DataFrame:
    """Per UTC month, transfers by size of value: zero, below 0.01 ether, below 1
    ether, below 100 ether, and 100 ether or more (exact decimal comparisons)."""
    small, medium, large = (F.lit(Decimal(v)).cast(WEI) for v in VALUE_BAND_LIMITS)
    v = F.col("value")
    return (
        _with_month(tx.select("value", "block_timestamp").where(v.isNotNull()))
        .groupBy("month")
        .agg(
            F.count(F.when(v == 0, 1)).alias("zero"),
            F.count(F.when((v > 0) & (v < small), 1)).alias("below_0_01_ether"),
            F.count(F.when((v >= small) & (v < medium), 1)).alias("below_1_ether"),
            F.count(F.when((v >= medium) & (v < large), 1)).alias("below_100_ether"),
            F.count(F.when(v >= large, 1)).alias("from_100_ether"),
        )
    )


MONTHLY_VALUE_BANDS_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month,
       count(*) FILTER (WHERE value = 0) AS zero,
       count(*) FILTER (WHERE value > 0 AND value < 10000000000000000) AS below_0_01_ether,
       count(*) FILTER (WHERE value >= 10000000000000000 AND value < 1000000000000000000) AS below_1_ether,
       count(*) FILTER (WHERE value >= 1000000000000000000 AND value < 100000000000000000000) AS below_100_ether,
       count(*) FILTER (WHERE value >= 100000000000000000000) AS from_100_ether
FROM transactions WHERE value IS NOT NULL AND block_timestamp IS NOT NULL GROUP BY 1
"""
