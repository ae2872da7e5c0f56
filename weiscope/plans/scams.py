"""Proceeds of reported scam addresses.

A match is a (transaction, scam listing) pair with the recipient equal to the
listed address verbatim and a non-zero value; an address listed twice matches
twice.  Transfers are first cut down to listed recipients with a broadcast
semi-join (the list is small, and its size is checked), so no shuffle carries
transfers to anyone else.  Sums over matches are then computed per recipient
(and month, where needed) and only then joined with the listings, which
multiplies each partial sum by the number of listings: exact, each transfer
touched once, and a busy recipient never meets the join row by row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weiscope.checkpoints import checkpointed
from weiscope.functions import exact_sum, month_labelled, utc_month_start
from weiscope.functions.calendar import SECONDS_PER_DAY
from weiscope.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast
from weiscope.operators.topk import top_k


class _ScamList:
    """The scam list, with one size check shared by every join of a job: a list
    of at most `broadcast_rows` rows is broadcast (and so are its distinct
    addresses); a larger one is joined by shuffle after the transfers have been
    aggregated per recipient."""

    def __init__(self, scams: DataFrame, broadcast_rows: int):
        self.scams = scams
        self.small = fits_broadcast(scams, broadcast_rows)

    def _shipped(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.small else df

    def listings(self, *columns: str) -> DataFrame:
        return self._shipped(self.scams.select(F.col("address").alias("to_address"), *columns))

    def flagged_addresses(self) -> DataFrame:
        """Distinct listed addresses as `to_address` with `_scam` true, for left
        joins that keep unlisted recipients."""
        return self._shipped(
            self.scams.select(F.col("address").alias("to_address")).distinct().withColumn("_scam", F.lit(True))
        )

    def nonzero_transfers(self, tx: DataFrame, *extra: str) -> DataFrame:
        """Non-zero transfers, cut down to listed recipients where each task reads
        them when the list is small; otherwise the later join does the filtering."""
        transfers = tx.select("to_address", "value", *extra).where(
            F.col("value").isNotNull() & (F.col("value") != 0) & F.col("to_address").isNotNull()
        )
        if self.small:
            return transfers.join(self.listings().distinct(), "to_address", "left_semi")
        return transfers


def _per_recipient(tx: DataFrame, listed: _ScamList) -> DataFrame:
    return (
        listed.nonzero_transfers(tx, "gas")
        .where(F.col("gas").isNotNull())
        .groupBy("to_address")
        .agg(exact_sum("gas").alias("_gas"), F.sum("value").alias("_value"))
    )


def scam_totals_by_status(tx: DataFrame, scams: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Gas and exact value of non-zero transfers to listed addresses, per category
    and listing status, sorted by both (null status first)."""
    listed = _ScamList(scams, broadcast_rows)
    matched = _per_recipient(tx, listed).join(listed.listings("category", "status"), "to_address", "inner")
    return (
        matched.groupBy("category", "status")
        .agg(F.sum("_gas").cast("bigint").alias("total_gas"), F.sum("_value").alias("total_value"))
        .orderBy(F.col("category").asc_nulls_first(), F.col("status").asc_nulls_first())
    )


SCAM_TOTALS_BY_STATUS_SQL = """
SELECT s.category, s.status, CAST(sum(t.gas) AS BIGINT) AS total_gas, sum(t.value) AS total_value
FROM transactions t JOIN scams s ON t.to_address = s.address
WHERE t.value IS NOT NULL AND t.value <> 0 AND t.gas IS NOT NULL
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""


def scam_totals_by_category(tx: DataFrame, scams: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Gas and exact value of non-zero transfers to listed addresses, per category."""
    return (
        scam_totals_by_status(tx, scams, broadcast_rows)
        .groupBy("category")
        .agg(F.sum("total_gas").alias("total_gas"), F.sum("total_value").alias("total_value"))
    )


SCAM_TOTALS_BY_CATEGORY_SQL = """
SELECT s.category, CAST(sum(t.gas) AS BIGINT) AS total_gas, sum(t.value) AS total_value
FROM transactions t JOIN scams s ON t.to_address = s.address
WHERE t.value IS NOT NULL AND t.value <> 0 AND t.gas IS NOT NULL
GROUP BY 1
"""


@month_labelled
def scam_monthly_value(tx: DataFrame, scams: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Matches and exact value per UTC month and scam category."""
    listed = _ScamList(scams, broadcast_rows)
    per_month = (
        listed.nonzero_transfers(tx, "gas", "block_timestamp")
        .where(F.col("gas").isNotNull() & F.col("block_timestamp").isNotNull())
        .groupBy("to_address", utc_month_start("block_timestamp").alias("month"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("value").alias("_value"))
    )
    matched = per_month.join(listed.listings("category"), "to_address", "inner")
    return matched.groupBy("month", "category").agg(
        F.sum("_n").alias("matches"), F.sum("_value").alias("total_value")
    )


SCAM_MONTHLY_VALUE_SQL = """
SELECT strftime(make_timestamp(t.block_timestamp * 1000000), '%Y-%m') AS month, s.category,
       count(*) AS matches, sum(t.value) AS total_value
FROM transactions t JOIN scams s ON t.to_address = s.address
WHERE t.value IS NOT NULL AND t.value <> 0 AND t.gas IS NOT NULL AND t.block_timestamp IS NOT NULL
GROUP BY 1, 2
"""


def scam_top_addresses(
    tx: DataFrame, scams: DataFrame, k: int = 10, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """The k listed addresses (each once) that received the most non-zero value."""
    listed = _ScamList(scams, broadcast_rows)
    per_address = (
        listed.nonzero_transfers(tx)
        .groupBy("to_address")
        .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("value").alias("total_value"))
        .join(listed.listings(), "to_address", "left_semi")
        .select(F.col("to_address").alias("address"), "tx_count", "total_value")
    )
    return top_k(per_address, "total_value", ["address"], k)


SCAM_TOP_ADDRESSES_SQL = """
SELECT to_address AS address, count(*) AS tx_count, sum(value) AS total_value
FROM transactions
WHERE value IS NOT NULL AND value <> 0 AND to_address IN (SELECT address FROM scams)
GROUP BY 1 ORDER BY total_value DESC, address LIMIT 10
"""


def scam_sender_counts(tx: DataFrame, scams: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Distinct senders of non-zero value to listed addresses, per scam category."""
    listed = _ScamList(scams, broadcast_rows)
    pairs = listed.nonzero_transfers(tx, "from_address").select("to_address", "from_address").distinct()
    return (
        pairs.join(listed.listings("category").distinct(), "to_address", "inner")
        .select("category", "from_address")
        .distinct()
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("senders"))
    )


SCAM_SENDER_COUNTS_SQL = """
SELECT s.category, count(DISTINCT t.from_address) AS senders
FROM transactions t JOIN scams s ON t.to_address = s.address
WHERE t.value IS NOT NULL AND t.value <> 0
GROUP BY 1
"""


@month_labelled
def monthly_scam_value_share(tx: DataFrame, scams: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per UTC month: non-zero transfers and their exact value, those to listed
    addresses, and the share of the month's value that went to scams.  Unlike
    the per-category totals, a transfer counts once however often its
    recipient is listed.

    Transfers are summed per (month, recipient) before they meet the distinct
    listed addresses, so a busy recipient arrives as one row per month."""
    listed = _ScamList(scams, broadcast_rows)
    per_recipient = (
        tx.select("to_address", "value", "block_timestamp")
        .where(F.col("value").isNotNull() & (F.col("value") != 0) & F.col("block_timestamp").isNotNull())
        .groupBy(utc_month_start("block_timestamp").alias("month"), "to_address")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("value").alias("_value"))
    )
    scam = F.col("_scam").isNotNull()
    return (
        per_recipient.join(listed.flagged_addresses(), "to_address", "left")
        .groupBy("month")
        .agg(
            F.sum("_n").cast("bigint").alias("transfers"),
            F.sum(F.when(scam, F.col("_n")).otherwise(F.lit(0))).cast("bigint").alias("scam_transfers"),
            F.sum("_value").alias("total_value"),
            F.coalesce(F.sum(F.when(scam, F.col("_value"))), F.lit(0).cast("decimal(38,0)")).alias("scam_value"),
        )
        .withColumn("scam_share", F.col("scam_value").cast("double") / F.col("total_value").cast("double"))
    )


MONTHLY_SCAM_VALUE_SHARE_SQL = """
WITH s AS (SELECT DISTINCT address FROM scams),
t AS (SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, to_address, value
      FROM transactions WHERE value IS NOT NULL AND value <> 0 AND block_timestamp IS NOT NULL)
SELECT t.month, count(*) AS transfers, count(s.address) AS scam_transfers,
       sum(t.value)::DECIMAL(38,0) AS total_value,
       coalesce(sum(t.value) FILTER (WHERE s.address IS NOT NULL), 0)::DECIMAL(38,0) AS scam_value,
       CAST(coalesce(sum(t.value) FILTER (WHERE s.address IS NOT NULL), 0) AS DOUBLE) / CAST(sum(t.value) AS DOUBLE)
         AS scam_share
FROM t LEFT JOIN s ON t.to_address = s.address GROUP BY 1
"""


def scam_first_seen_lag(
    tx: DataFrame, scams: DataFrame, reports: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Per listed address: its first non-zero incoming transfer, the earliest report that
    listed it, and the seconds between them (negative if the report came first).  Addresses
    without transfers or without a dated report keep nulls."""
    first = (
        _ScamList(scams, broadcast_rows)
        .nonzero_transfers(tx, "block_timestamp")
        .groupBy(F.col("to_address").alias("address"))
        .agg(F.min("block_timestamp").alias("first_transfer_at"))
    )
    return (
        scams.select("address", "report_id")
        .join(reports, "report_id", "left")
        .groupBy("address")
        .agg(F.min("reported_at").alias("reported_at"))
        .join(first, "address", "left")
        .select(
            "address", "first_transfer_at", "reported_at",
            (F.col("reported_at") - F.col("first_transfer_at")).alias("lag_seconds"),
        )
    )


SCAM_FIRST_SEEN_LAG_SQL = """
WITH f AS (SELECT to_address AS address, min(block_timestamp) AS first_transfer_at FROM transactions
           WHERE value IS NOT NULL AND value <> 0 GROUP BY 1),
r AS (SELECT s.address, min(p.reported_at) AS reported_at
      FROM scams s LEFT JOIN scam_reports p USING (report_id) GROUP BY 1)
SELECT address, first_transfer_at, reported_at, reported_at - first_transfer_at AS lag_seconds
FROM r LEFT JOIN f USING (address)
"""


def report_window_traffic(
    tx: DataFrame, scams: DataFrame, reports: DataFrame, days: int = 7, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Per dated report: all transactions in the `days` before and after it, and those that
    paid one of the addresses it listed.  Windows may overlap, so a payment can count for
    many reports; a report filed again counts by its first date.

    The traffic of a window is the difference of two running counts, taken from one row per
    day and, within the days where a window begins or ends, from one row per second.
    Payments meet the reports through the listed addresses.
    """
    width = days * SECONDS_PER_DAY
    dated = checkpointed(reports.where(F.col("reported_at").isNotNull()).groupBy("report_id").agg(F.min("reported_at").alias("reported_at")))
    day = lambda at: F.floor(F.col(at) / SECONDS_PER_DAY).alias("_day")

    per_second = tx.where(F.col("block_timestamp").isNotNull()).groupBy(F.col("block_timestamp").alias("_at")).agg(F.count(F.lit(1)).alias("_n"))
    per_second = checkpointed(per_second.withColumn("_day", day("_at")))
    # The number of transactions before a bound is that of all earlier days, which a running
    # count over the days gives, and that of earlier seconds of its own day.
    bounds = checkpointed(
        dated.select(F.explode(F.array(F.col("reported_at") - width + 1, F.col("reported_at"), F.col("reported_at") + width)).alias("_bound"))
        .distinct()
        .withColumn("_day", day("_bound"))
    )
    days_seen = per_second.groupBy("_day").agg(F.sum("_n").alias("_n")).unionByName(bounds.select("_day", F.lit(0).cast("long").alias("_n")))
    running = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)  # one row per day
    earlier_days = days_seen.groupBy("_day").agg(F.sum("_n").alias("_n")).select("_day", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_n"))
    same_day = per_second.join(bounds, "_day").where(F.col("_at") < F.col("_bound")).select("_bound", "_n")
    before = same_day.unionByName(bounds.join(earlier_days, "_day").select("_bound", "_n")).groupBy("_bound").agg(F.sum("_n").alias("_n"))
    before = checkpointed(before)

    def until(bound: Column, name: str) -> DataFrame:
        return dated.select("report_id", bound.alias("_bound")).join(before, "_bound").select("report_id", F.col("_n").alias(name))

    paid = (
        _ScamList(scams, broadcast_rows)
        .nonzero_transfers(tx, "block_timestamp")
        .groupBy(F.col("to_address").alias("address"), "block_timestamp")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    listed = scams.select("report_id", "address").distinct().join(dated, "report_id")
    since = F.col("block_timestamp") - F.col("reported_at")
    victims = (
        paid.join(listed, "address")
        .where((since > -width) & (since < width))
        .groupBy("report_id")
        .agg(F.sum(F.when(since < 0, F.col("_n"))).alias("_scam_before"), F.sum(F.when(since >= 0, F.col("_n"))).alias("_scam_after"))
    )
    at = F.col("reported_at")
    return (
        dated.join(until(at - width + 1, "_start"), "report_id")
        .join(until(at, "_report"), "report_id")
        .join(until(at + width, "_end"), "report_id")
        .join(victims, "report_id", "left")
        .select(
            "report_id",
            "reported_at",
            (F.col("_report") - F.col("_start")).alias("tx_before"),
            (F.col("_end") - F.col("_report")).alias("tx_after"),
            F.coalesce("_scam_before", F.lit(0)).alias("scam_tx_before"),
            F.coalesce("_scam_after", F.lit(0)).alias("scam_tx_after"),
        )
    )


REPORT_WINDOW_TRAFFIC_SQL = """
WITH r AS (SELECT report_id, min(reported_at) AS reported_at FROM scam_reports WHERE reported_at IS NOT NULL GROUP BY 1),
l AS (SELECT DISTINCT report_id, address FROM scams),
t AS (SELECT block_timestamp AS sent_at, count(*) AS n FROM transactions WHERE block_timestamp IS NOT NULL GROUP BY 1),
a AS (
  SELECT r.report_id, sum(n) FILTER (WHERE sent_at < reported_at) AS before, sum(n) FILTER (WHERE sent_at >= reported_at) AS after
  FROM r JOIN t ON sent_at > reported_at - 604800 AND sent_at < reported_at + 604800 GROUP BY 1),
s AS (
  SELECT r.report_id, count(*) FILTER (WHERE block_timestamp < reported_at) AS before,
         count(*) FILTER (WHERE block_timestamp >= reported_at) AS after
  FROM r JOIN l USING (report_id) JOIN transactions x ON x.to_address = l.address AND x.value <> 0
   AND block_timestamp > reported_at - 604800 AND block_timestamp < reported_at + 604800 GROUP BY 1)
SELECT r.report_id, r.reported_at, CAST(coalesce(a.before, 0) AS BIGINT) AS tx_before, CAST(coalesce(a.after, 0) AS BIGINT) AS tx_after,
       coalesce(s.before, 0) AS scam_tx_before, coalesce(s.after, 0) AS scam_tx_after
FROM r LEFT JOIN a USING (report_id) LEFT JOIN s USING (report_id)
"""


def scam_victim_category_counts(
    tx: DataFrame, scams: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """How many senders paid listed addresses of exactly `categories` distinct
    scam categories, for each number that occurs: people who fall for one kind
    of scam against those who fall for several.  Non-zero transfers only;
    listings without a category are left out."""
    listed = _ScamList(scams, broadcast_rows)
    pairs = listed.nonzero_transfers(tx, "from_address").select("to_address", "from_address").distinct()
    named = listed.listings("category").where(F.col("category").isNotNull()).distinct()
    per_sender = (
        pairs.join(named, "to_address", "inner")
        .select("from_address", "category")
        .distinct()
        .groupBy("from_address")
        .agg(F.count(F.lit(1)).alias("categories"))
    )
    return per_sender.groupBy("categories").agg(F.count(F.lit(1)).alias("senders"))


SCAM_VICTIM_CATEGORY_COUNTS_SQL = """
WITH v AS (
  SELECT t.from_address, count(DISTINCT s.category) AS categories
  FROM transactions t JOIN scams s ON t.to_address = s.address
  WHERE t.value IS NOT NULL AND t.value <> 0 AND s.category IS NOT NULL
  GROUP BY 1)
SELECT categories, count(*) AS senders FROM v GROUP BY 1
"""
