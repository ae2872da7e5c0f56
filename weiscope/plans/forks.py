"""Gas prices and activity in the days around protocol forks.

Window bounds are literals computed on the driver from the fork list, so the
range test is pushed into the Parquet scan and skips row groups outside every
window; no interval join is planned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weiscope.functions import exact_mean, exact_sum, floor_div, midnight_epoch, utc_day
from weiscope.operators.windows import DEFAULT_FORKS, Fork, fork_label, in_any_window

SECONDS_PER_DAY = 86400


def fork_daily_gas_price(tx: DataFrame, forks=DEFAULT_FORKS, days: int = 7, window_tz: str = "UTC") -> DataFrame:
    """Floored daily mean gas price inside each fork window, sorted by fork and day.

    `window_tz` is the fixed zone ('UTC' or '+HH:MM') whose midnights bound the
    windows; days are always UTC dates.
    """
    ts = F.col("block_timestamp")
    return (
        tx.select("gas_price", "block_timestamp")
        .where(F.col("gas_price").isNotNull() & in_any_window(ts, forks, days, window_tz))
        .groupBy(fork_label(ts, forks, days, window_tz).alias("fork_name"), utc_day(ts).alias("day"))
        .agg(exact_sum("gas_price").alias("_total"), F.count(F.lit(1)).alias("_n"))
        .select("fork_name", "day", floor_div("_total", "_n").alias("avg_gas_price"))
        .orderBy("fork_name", "day")
    )


def _fork_sql(tail: str, lo_shift: str = "", hi_shift: str = "") -> str:
    return f"""
WITH w AS (
  SELECT *, CASE
    WHEN block_timestamp > epoch(DATE '2017-10-09'){lo_shift} AND block_timestamp < epoch(DATE '2017-10-23'){hi_shift} THEN 'Byzantium'
    WHEN block_timestamp > epoch(DATE '2016-10-11'){lo_shift} AND block_timestamp < epoch(DATE '2016-10-25'){hi_shift} THEN 'Tangerine whistle'
  END AS fork_name
  FROM transactions WHERE block_timestamp IS NOT NULL)
{tail}
"""


_GAS_TAIL = """SELECT fork_name, CAST(make_timestamp(block_timestamp * 1000000) AS DATE) AS day,
       CAST(CAST(sum(gas_price) AS HUGEINT) // count(*) AS BIGINT) AS avg_gas_price
FROM w WHERE fork_name IS NOT NULL AND gas_price IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

FORK_DAILY_GAS_PRICE_SQL = _fork_sql(_GAS_TAIL)
FORK_DAILY_GAS_PRICE_OFFSET_SQL = _fork_sql(_GAS_TAIL, " - 3600", " - 3600")


def fork_daily_tx_count(tx: DataFrame, forks=DEFAULT_FORKS, days: int = 7) -> DataFrame:
    """Transactions per UTC day inside each fork window."""
    ts = F.col("block_timestamp")
    return (
        tx.select("block_timestamp")
        .where(in_any_window(ts, forks, days))
        .groupBy(fork_label(ts, forks, days).alias("fork_name"), utc_day(ts).alias("day"))
        .agg(F.count(F.lit(1)).alias("tx_count"))
    )


FORK_DAILY_TX_COUNT_SQL = _fork_sql(
    """SELECT fork_name, CAST(make_timestamp(block_timestamp * 1000000) AS DATE) AS day, count(*) AS tx_count
FROM w WHERE fork_name IS NOT NULL GROUP BY 1, 2"""
)


def fork_before_after_gas_price(tx: DataFrame, forks=DEFAULT_FORKS, days: int = 7) -> DataFrame:
    """Mean gas price in the `days` before and after each fork's UTC midnight.

    Forks are judged independently, so all of them are measured in one pass with
    conditional sums, then turned into one row per fork.
    """
    ts = F.col("block_timestamp")
    forks = [f if isinstance(f, Fork) else Fork(*f) for f in forks]
    if not forks:
        return tx.sparkSession.createDataFrame([], "fork_name string, avg_before double, avg_after double")
    price = F.col("gas_price")
    aggs, rows = [], []
    for i, fork in enumerate(forks):
        m = midnight_epoch(fork.date)
        before = (ts > m - days * SECONDS_PER_DAY) & (ts < m)
        after = (ts >= m) & (ts < m + days * SECONDS_PER_DAY)
        aggs += [
            exact_sum(F.when(before, price)).alias(f"_sb{i}"),
            F.count(F.when(before, 1)).alias(f"_nb{i}"),
            exact_sum(F.when(after, price)).alias(f"_sa{i}"),
            F.count(F.when(after, 1)).alias(f"_na{i}"),
        ]
        rows.append(
            F.struct(
                F.lit(fork.name).alias("fork_name"),
                exact_mean(f"_sb{i}", f"_nb{i}").alias("avg_before"),
                exact_mean(f"_sa{i}", f"_na{i}").alias("avg_after"),
            )
        )
    totals = (
        tx.select("gas_price", "block_timestamp")
        .where(F.col("gas_price").isNotNull() & in_any_window(ts, forks, days))
        .agg(*aggs)
    )
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


FORK_BEFORE_AFTER_GAS_PRICE_SQL = """
WITH f(fork_name, m) AS (VALUES ('Tangerine whistle', epoch(DATE '2016-10-18')), ('Byzantium', epoch(DATE '2017-10-16')))
SELECT f.fork_name,
  (SELECT CAST(CAST(sum(gas_price) AS VARCHAR) AS DOUBLE) / count(*) FROM transactions
    WHERE gas_price IS NOT NULL AND block_timestamp > f.m - 604800 AND block_timestamp < f.m) AS avg_before,
  (SELECT CAST(CAST(sum(gas_price) AS VARCHAR) AS DOUBLE) / count(*) FROM transactions
    WHERE gas_price IS NOT NULL AND block_timestamp >= f.m AND block_timestamp < f.m + 604800) AS avg_after
FROM f
"""
