"""Who receives and sends the most, and how contracts rank.

Every ranking aggregates per address before anything meets by address.
Contract rankings put transfers and contract listings in one tagged bag and
aggregate it once per address, which replaces a join; the rest join per-address
aggregates.  Partial aggregation collapses a hot recipient (one exchange contract
takes about a tenth of all transfers) inside each task, so no task receives a
hot key's rows.  Top-k is a bounded TakeOrderedAndProject; per-month top-k gets a
partial per-group limit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weiscope.functions import month_labelled, utc_month_start
from weiscope.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast
from weiscope.operators.quantiles import nearest_rank_quantiles
from weiscope.operators.topk import top_k, top_k_per_group
from weiscope.schemas import WEI


def _zero_wei():
    return F.lit(0).cast(WEI)


def recipient_value_totals(tx: DataFrame) -> DataFrame:
    """Per non-null recipient (verbatim): all rows to it and the exact sum of
    their non-null values (0 if none)."""
    return (
        tx.select("to_address", "value")
        .where(F.col("to_address").isNotNull())
        .groupBy("to_address")
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.coalesce(F.sum("value"), _zero_wei()).alias("total_value"),
        )
    )


RECIPIENT_VALUE_TOTALS_SQL = """
SELECT to_address, count(*) AS tx_count, coalesce(sum(value), 0)::DECIMAL(38,0) AS total_value
FROM transactions WHERE to_address IS NOT NULL GROUP BY to_address
"""


def top_recipients(tx: DataFrame, k: int = 10) -> DataFrame:
    """The k recipients of any kind with the largest exact total value."""
    totals = recipient_value_totals(tx).select("to_address", "total_value")
    return top_k(totals, "total_value", ["to_address"], k)


TOP_RECIPIENTS_SQL = """
SELECT to_address, coalesce(sum(value), 0)::DECIMAL(38,0) AS total_value
FROM transactions WHERE to_address IS NOT NULL GROUP BY to_address
ORDER BY total_value DESC, to_address LIMIT 10
"""


def top_senders(tx: DataFrame, k: int = 10) -> DataFrame:
    """The k senders with the largest exact total value sent."""
    totals = (
        tx.select("from_address", "value")
        .groupBy("from_address")
        .agg(F.coalesce(F.sum("value"), _zero_wei()).alias("total_value"))
    )
    return top_k(totals, "total_value", ["from_address"], k)


TOP_SENDERS_SQL = """
SELECT from_address, coalesce(sum(value), 0)::DECIMAL(38,0) AS total_value
FROM transactions GROUP BY from_address ORDER BY total_value DESC, from_address LIMIT 10
"""


def contract_addresses(contracts: DataFrame) -> DataFrame:
    """Distinct listed contract addresses."""
    return contracts.select("address").distinct()


def _transfers_and_listings(tx: DataFrame, contracts: DataFrame, measure, measure_type: str) -> DataFrame:
    """Transfers (address, measure) and contract listings tagged `_listed`, in one
    bag, so that a single grouped aggregation both totals the transfers and marks
    the contracts: one shuffle of partial aggregates instead of two aggregations
    and a join.  A busy recipient collapses to one partial row per task."""
    paid = tx.select(
        F.col("to_address").alias("address"), measure.cast(measure_type).alias("_m"), F.lit(False).alias("_listed")
    ).where(F.col("address").isNotNull())
    listed = contracts.select("address", F.lit(None).cast(measure_type).alias("_m"), F.lit(True).alias("_listed"))
    return paid.unionByName(listed)


def contract_value_totals(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every distinct contract with the exact value it received, 0 when unpaid."""
    bag = _transfers_and_listings(tx, contracts, F.col("value"), "decimal(38,0)")
    return (
        bag.groupBy("address")
        .agg(F.sum("_m").alias("_total"), F.bool_or("_listed").alias("_is_contract"))
        .where(F.col("_is_contract"))
        .select("address", F.coalesce("_total", _zero_wei()).alias("total_value"))
    )


def top_contracts(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The k contracts that received the most value; each address once, unpaid ones score 0."""
    return top_k(contract_value_totals(tx, contracts), "total_value", ["address"], k)


TOP_CONTRACTS_SQL = """
WITH c AS (SELECT DISTINCT address FROM contracts),
t AS (SELECT to_address, sum(value) AS total FROM transactions WHERE value IS NOT NULL GROUP BY to_address)
SELECT c.address, coalesce(t.total, 0)::DECIMAL(38,0) AS total_value
FROM c LEFT JOIN t ON c.address = t.to_address
ORDER BY total_value DESC, c.address LIMIT 10
"""


def top_contracts_joined(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The contract ranking as an inner join of recipient totals with contract rows:
    a contract listed twice appears twice and unpaid contracts vanish.

    Computed as one tagged aggregation per address (value received, number of
    listings); each paid contract is then repeated once per listing.
    """
    paid = tx.select(
        F.col("to_address").alias("address"), "value", F.lit(0).alias("_listing")
    ).where(F.col("address").isNotNull() & F.col("value").isNotNull())
    listed = contracts.select("address", F.lit(None).cast(WEI).alias("value"), F.lit(1).alias("_listing"))
    per_address = (
        paid.unionByName(listed)
        .groupBy("address")
        .agg(F.sum("value").alias("total_value"), F.sum("_listing").alias("_listings"))
        .where(F.col("total_value").isNotNull() & (F.col("_listings") > 0))
    )
    repeated = per_address.select(
        "address", "total_value", F.explode(F.array_repeat(F.lit(1), F.col("_listings").cast("int"))).alias("_copy")
    )
    return top_k(repeated.drop("_copy"), "total_value", ["address"], k)


TOP_CONTRACTS_JOINED_SQL = """
WITH t AS (SELECT to_address, sum(value) AS total FROM transactions WHERE value IS NOT NULL GROUP BY to_address)
SELECT c.address, t.total AS total_value
FROM t JOIN contracts c ON c.address = t.to_address
ORDER BY total_value DESC, c.address LIMIT 10
"""


def top_contracts_by_tx_count(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The k contracts that received the most transactions, whatever their value."""
    bag = _transfers_and_listings(tx, contracts, F.lit(1), "bigint")
    ranked = (
        bag.groupBy("address")
        .agg(F.sum("_m").alias("_n"), F.bool_or("_listed").alias("_is_contract"))
        .where(F.col("_is_contract"))
        .select("address", F.coalesce("_n", F.lit(0)).cast("bigint").alias("tx_count"))
    )
    return top_k(ranked, "tx_count", ["address"], k)


TOP_CONTRACTS_BY_TX_COUNT_SQL = """
WITH c AS (SELECT DISTINCT address FROM contracts),
t AS (SELECT to_address, count(*) AS n FROM transactions WHERE to_address IS NOT NULL GROUP BY to_address)
SELECT c.address, coalesce(t.n, 0) AS tx_count
FROM c LEFT JOIN t ON c.address = t.to_address
ORDER BY tx_count DESC, c.address LIMIT 10
"""


def top_contracts_by_unique_senders(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The k contracts paid by the most distinct sender addresses (exact; a
    contract no one sent to scores 0): popularity with users rather than volume.

    Repeated (recipient, sender) pairs are removed first, shuffled on both
    columns, so a contract with a huge following spreads over many tasks; each
    remaining pair then counts once in the tagged aggregation with the listings."""
    pairs = tx.select("to_address", "from_address").where(F.col("to_address").isNotNull()).distinct()
    bag = _transfers_and_listings(pairs, contracts, F.lit(1), "bigint")
    ranked = (
        bag.groupBy("address")
        .agg(F.sum("_m").alias("_n"), F.bool_or("_listed").alias("_is_contract"))
        .where(F.col("_is_contract"))
        .select("address", F.coalesce("_n", F.lit(0)).cast("bigint").alias("senders"))
    )
    return top_k(ranked, "senders", ["address"], k)


TOP_CONTRACTS_BY_UNIQUE_SENDERS_SQL = """
WITH c AS (SELECT DISTINCT address FROM contracts),
s AS (SELECT to_address, count(DISTINCT from_address) AS n FROM transactions
      WHERE to_address IS NOT NULL GROUP BY to_address)
SELECT c.address, coalesce(s.n, 0) AS senders
FROM c LEFT JOIN s ON c.address = s.to_address
ORDER BY senders DESC, c.address LIMIT 10
"""


@month_labelled
def monthly_contract_traffic_share(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per UTC month: transactions, how many went to a listed contract (listed at
    any time, matched verbatim), and that share, to follow how much of the chain's
    traffic is contract calls rather than plain payments.

    Transactions are counted per (month, recipient) before meeting the contract
    list, so a busy recipient arrives as one row per month and the join pairs at
    most one row per month with each listed address."""
    per_recipient = (
        tx.where(F.col("block_timestamp").isNotNull())
        .groupBy(utc_month_start("block_timestamp").alias("month"), "to_address")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    listed = contract_addresses(contracts).select(F.col("address").alias("to_address"), F.lit(True).alias("_contract"))
    return (
        per_recipient.join(listed, "to_address", "left")
        .groupBy("month")
        .agg(
            F.sum("_n").cast("bigint").alias("tx_count"),
            F.sum(F.when(F.col("_contract"), F.col("_n")).otherwise(F.lit(0))).cast("bigint").alias("to_contracts"),
        )
        .withColumn("contract_share", F.col("to_contracts") / F.col("tx_count"))
    )


MONTHLY_CONTRACT_TRAFFIC_SHARE_SQL = """
WITH c AS (SELECT DISTINCT address FROM contracts)
SELECT strftime(make_timestamp(t.block_timestamp * 1000000), '%Y-%m') AS month, count(*) AS tx_count,
       count(c.address) AS to_contracts, count(c.address) / count(*) AS contract_share
FROM transactions t LEFT JOIN c ON t.to_address = c.address
WHERE t.block_timestamp IS NOT NULL GROUP BY 1
"""


def unpaid_contracts(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Contracts that never appear as a recipient, with their first listed block.

    Listings and recipients meet in one grouped aggregation per address; partial
    aggregation collapses a busy recipient inside each task before the shuffle.
    """
    recipients = tx.select(
        F.col("to_address").alias("address"), F.lit(None).cast("bigint").alias("_m"), F.lit(False).alias("_listed")
    ).where(F.col("address").isNotNull())
    listed = contracts.select("address", F.col("block_number").alias("_m"), F.lit(True).alias("_listed"))
    return (
        listed.unionByName(recipients)
        .groupBy("address")
        .agg(
            F.min("_m").alias("first_block"),
            F.bool_or("_listed").alias("_is_contract"),
            F.bool_or(~F.col("_listed")).alias("_is_recipient"),
        )
        .where(F.col("_is_contract") & ~F.col("_is_recipient"))
        .select("address", "first_block")
    )


UNPAID_CONTRACTS_SQL = """
SELECT address, min(block_number) AS first_block FROM contracts c
WHERE NOT EXISTS (SELECT 1 FROM transactions t WHERE t.to_address = c.address)
GROUP BY address
"""


@month_labelled
def top_contracts_by_month(tx: DataFrame, contracts: DataFrame, k: int = 3) -> DataFrame:
    """For each UTC month, the k contracts that received the most value that month."""
    monthly = (
        tx.select(F.col("to_address").alias("address"), "value", "block_timestamp")
        .where(F.col("value").isNotNull() & F.col("block_timestamp").isNotNull())
        .groupBy(utc_month_start("block_timestamp").alias("month"), "address")
        .agg(F.sum("value").alias("total_value"))
    )
    paid = monthly.join(contract_addresses(contracts), "address", "left_semi")
    ranked = top_k_per_group(paid, ["month"], "total_value", ["address"], k)
    return ranked.select("month", F.col("rank").cast("int"), "address", "total_value")


TOP_CONTRACTS_BY_MONTH_SQL = """
WITH m AS (
  SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, to_address AS address,
         sum(value) AS total_value
  FROM transactions WHERE value IS NOT NULL AND block_timestamp IS NOT NULL
    AND to_address IN (SELECT address FROM contracts)
  GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY total_value DESC, address) AS rank FROM m)
SELECT month, CAST(rank AS INTEGER) AS rank, address, total_value FROM r WHERE rank <= 3
"""


@month_labelled
def token_contract_monthly_activity(
    tx: DataFrame, contracts: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Monthly transactions, distinct senders and distinct tokens for transfers to
    contracts declaring the fungible-token interface.

    A token list small enough to broadcast filters the transfers where they are
    read.  A larger one is joined after counting per (month, token, sender),
    which spreads a busy token over its many senders before the join.
    """
    tokens = contracts.where(F.col("is_erc20")).select(F.col("address").alias("to_address")).distinct()
    timed = tx.select("from_address", "to_address", "block_timestamp").where(F.col("block_timestamp").isNotNull())
    if fits_broadcast(tokens, broadcast_rows):
        traffic = timed.join(F.broadcast(tokens), "to_address", "left_semi").select(
            utc_month_start("block_timestamp").alias("month"), "to_address", "from_address", F.lit(1).alias("_n")
        )
    else:
        traffic = (
            timed.groupBy(utc_month_start("block_timestamp").alias("month"), "to_address", "from_address")
            .agg(F.count(F.lit(1)).alias("_n"))
            .join(tokens, "to_address", "left_semi")
        )
    return traffic.groupBy("month").agg(
        F.sum("_n").cast("bigint").alias("tx_count"),
        F.countDistinct("from_address").alias("senders"),
        F.countDistinct("to_address").alias("tokens"),
    )


TOKEN_CONTRACT_MONTHLY_ACTIVITY_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, count(*) AS tx_count,
       count(DISTINCT from_address) AS senders, count(DISTINCT to_address) AS tokens
FROM transactions
WHERE block_timestamp IS NOT NULL AND to_address IN (SELECT address FROM contracts WHERE is_erc20)
GROUP BY 1
"""


def contract_registry(contracts: DataFrame) -> DataFrame:
    """One row per contract address: earliest block, the smallest timestamp listed
    with that block, and how many rows list the address.

    Built from hash aggregations only: per (address, block) the earliest timestamp
    and the row count (repeated listings collapse inside each task), then per
    address the earliest block and the total count, joined back one row per
    address to pick the timestamp of that block.
    """
    per_block = contracts.groupBy("address", "block_number").agg(
        F.min("block_timestamp").alias("_ts"), F.count(F.lit(1)).alias("_rows")
    )
    per_address = per_block.groupBy("address").agg(
        F.min("block_number").alias("first_block"), F.sum("_rows").alias("listings")
    )
    first = per_block.select("address", F.col("block_number").alias("first_block"), F.col("_ts").alias("first_timestamp"))
    return per_address.join(first, ["address", "first_block"], "left").select(
        "address", "first_block", "first_timestamp", "listings"
    )


CONTRACT_REGISTRY_SQL = """
SELECT address, min(block_number) AS first_block,
       min(block_timestamp) FILTER (WHERE block_number = fb) AS first_timestamp, count(*) AS listings
FROM (SELECT *, min(block_number) OVER (PARTITION BY address) AS fb FROM contracts)
GROUP BY address
"""


@month_labelled
def monthly_contract_creations(contracts: DataFrame) -> DataFrame:
    """New contracts per UTC month, each address counted once at its earliest listing."""
    return (
        contract_registry(contracts)
        .groupBy(utc_month_start("first_timestamp").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_contracts"))
    )


MONTHLY_CONTRACT_CREATIONS_SQL = """
WITH f AS (
  SELECT address, min(block_timestamp) FILTER (WHERE block_number = fb) AS ts
  FROM (SELECT *, min(block_number) OVER (PARTITION BY address) AS fb FROM contracts)
  GROUP BY address)
SELECT strftime(make_timestamp(ts * 1000000), '%Y-%m') AS month, count(*) AS new_contracts FROM f GROUP BY 1
"""


@month_labelled
def contract_first_payment_delay(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """How quickly new contracts are first paid, per UTC month of creation.

    Creation is a contract's earliest listing (as in `contract_registry`); its
    first payment is the earliest timestamped transfer of positive value to it.
    Per month: contracts created, how many were ever paid, and the mean and
    nearest-rank median delay in seconds (negative when the address was funded
    before the contract was created at it).
    """
    # Two grouped aggregations, one row per address each, joined: the transfer
    # side is a hash aggregation with partial sums, so a busy recipient collapses
    # inside each task before the shuffle.
    created = contract_registry(contracts).select("address", F.col("first_timestamp").alias("created"))
    first_paid = (
        tx.where((F.col("value") > 0) & F.col("block_timestamp").isNotNull())
        .groupBy(F.col("to_address").alias("address"))
        .agg(F.min("block_timestamp").alias("paid"))
    )
    per_contract = created.join(first_paid, "address", "left")
    joined = per_contract.select(
        utc_month_start("created").alias("month"), (F.col("paid") - F.col("created")).alias("delay")
    )
    counts = joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count("delay").alias("paid"),
        F.avg(F.col("delay").cast("double")).alias("avg_delay_seconds"),
    )
    medians = nearest_rank_quantiles(
        joined.where(F.col("delay").isNotNull()), ["month"], "delay", {"median_delay_seconds": 0.5}
    )
    return counts.join(medians, "month", "left")


CONTRACT_FIRST_PAYMENT_DELAY_SQL = """
WITH c AS (
  SELECT address, min(block_timestamp) FILTER (WHERE block_number = fb) AS created
  FROM (SELECT *, min(block_number) OVER (PARTITION BY address) AS fb FROM contracts) GROUP BY address),
p AS (SELECT to_address, min(block_timestamp) AS paid FROM transactions
      WHERE value > 0 AND block_timestamp IS NOT NULL GROUP BY to_address),
j AS (SELECT strftime(make_timestamp(c.created * 1000000), '%Y-%m') AS month, p.paid - c.created AS delay
      FROM c LEFT JOIN p ON c.address = p.to_address),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY delay) AS pos,
             count(delay) OVER (PARTITION BY month) AS n FROM j WHERE delay IS NOT NULL)
SELECT j.month, count(*) AS contracts, count(j.delay) AS paid, avg(CAST(j.delay AS DOUBLE)) AS avg_delay_seconds,
       (SELECT max(delay) FROM r WHERE r.month = j.month AND r.pos = CAST(ceil(r.n * 0.5) AS BIGINT)) AS median_delay_seconds
FROM j GROUP BY j.month
"""


def contract_value_retention(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per distinct contract: exact value received and value sent on, and the
    share of what it received that it still holds (null when it received
    nothing).  Tells pass-through contracts from ones that keep funds.

    Incoming transfers, outgoing transfers and listings meet in one tagged
    aggregation per address, so no join sees raw transfers.
    """
    incoming = tx.select(
        F.col("to_address").alias("address"), F.col("value").alias("_in"), F.lit(None).cast(WEI).alias("_out"),
        F.lit(False).alias("_listed"),
    ).where(F.col("address").isNotNull() & F.col("_in").isNotNull())
    outgoing = tx.select(
        F.col("from_address").alias("address"), F.lit(None).cast(WEI).alias("_in"), F.col("value").alias("_out"),
        F.lit(False).alias("_listed"),
    ).where(F.col("_out").isNotNull())
    listed = contracts.select(
        "address", F.lit(None).cast(WEI).alias("_in"), F.lit(None).cast(WEI).alias("_out"), F.lit(True).alias("_listed")
    )
    per_address = (
        incoming.unionByName(outgoing)
        .unionByName(listed)
        .groupBy("address")
        .agg(F.sum("_in").alias("_received"), F.sum("_out").alias("_sent"), F.bool_or("_listed").alias("_is_contract"))
        .where(F.col("_is_contract"))
    )
    received = F.coalesce("_received", F.lit(0).cast(WEI))
    sent = F.coalesce("_sent", F.lit(0).cast(WEI))
    return per_address.select(
        "address",
        received.alias("value_received"),
        sent.alias("value_sent"),
        F.when(received > 0, (received - sent).cast("double") / received.cast("double")).alias("retained_share"),
    )


CONTRACT_VALUE_RETENTION_SQL = """
WITH c AS (SELECT DISTINCT address FROM contracts),
i AS (SELECT to_address AS address, sum(value) AS v FROM transactions WHERE value IS NOT NULL GROUP BY 1),
o AS (SELECT from_address AS address, sum(value) AS v FROM transactions WHERE value IS NOT NULL GROUP BY 1)
SELECT c.address, coalesce(i.v, 0)::DECIMAL(38,0) AS value_received, coalesce(o.v, 0)::DECIMAL(38,0) AS value_sent,
       CASE WHEN coalesce(i.v, 0) > 0
            THEN CAST(CAST(coalesce(i.v, 0) - coalesce(o.v, 0) AS VARCHAR) AS DOUBLE) / CAST(CAST(i.v AS VARCHAR) AS DOUBLE)
       END AS retained_share
FROM c LEFT JOIN i ON c.address = i.address LEFT JOIN o ON c.address = o.address
"""
