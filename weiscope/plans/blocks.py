"""Blocks and miners: rankings, monthly block statistics, consistency checks
between the blocks and transactions exports, and block timing.

Rows of one block height are identical copies in the export; jobs that need one
row per height drop the copies with a grouped aggregation keyed by height, which
collapses copies inside each task.  Blocks meet transactions or contracts only
as aggregates per block number (or in one tagged aggregation per height), never
as raw rows, so neither a busy recipient nor a much-repeated row skews them.
Orderings along the chain use per-range windows, never one global window.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weiscope.functions import exact_sum, floor_div, month_labelled, utc_day, utc_month_start
from weiscope.operators.sequence import with_predecessor
from weiscope.operators.topk import top_k, top_k_per_group
from weiscope.operators.windows import DEFAULT_FORKS, fork_label, in_any_window
from weiscope.schemas import WEI


def top_miners(blocks: DataFrame, k: int = 10) -> DataFrame:
    """The k miners credited with the most block bytes (rows without a size ignored)."""
    sizes = (
        blocks.select("miner", "size")
        .where(F.col("size").isNotNull())
        .groupBy("miner")
        .agg(F.sum("size").alias("total_size"))
    )
    return top_k(sizes, "total_size", ["miner"], k)


TOP_MINERS_SQL = """
SELECT miner, sum(size) AS total_size FROM blocks WHERE size IS NOT NULL
GROUP BY miner ORDER BY total_size DESC, miner LIMIT 10
"""


def miner_block_counts(blocks: DataFrame, k: int = 10) -> DataFrame:
    """The k miners credited with the most block rows."""
    counts = blocks.groupBy("miner").agg(F.count(F.lit(1)).alias("blocks"))
    return top_k(counts, "blocks", ["miner"], k)


MINER_BLOCK_COUNTS_SQL = """
SELECT miner, count(*) AS blocks FROM blocks GROUP BY miner ORDER BY blocks DESC, miner LIMIT 10
"""


@month_labelled
def miner_monthly_share(blocks: DataFrame) -> DataFrame:
    """For each UTC month, the miner with the most blocks and its share of them."""
    per_miner = blocks.groupBy(utc_month_start("block_timestamp").alias("month"), "miner").agg(
        F.count(F.lit(1)).alias("blocks")
    )
    # The leader per month comes from a per-group limit (at most one row per month
    # and task crosses the shuffle); the month's total from a grouped sum.
    leader = top_k_per_group(per_miner, ["month"], "blocks", ["miner"], 1)
    totals = per_miner.groupBy("month").agg(F.sum("blocks").alias("_month_blocks"))
    return leader.join(totals, "month").select(
        "month", "miner", "blocks", (F.col("blocks") / F.col("_month_blocks")).alias("share")
    )


MINER_MONTHLY_SHARE_SQL = """
WITH m AS (
  SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, miner, count(*) AS blocks
  FROM blocks GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY blocks DESC, miner) AS rn,
             sum(blocks) OVER (PARTITION BY month) AS total FROM m)
SELECT month, miner, blocks, blocks / total AS share FROM r WHERE rn = 1
"""


@month_labelled
def monthly_block_stats(blocks: DataFrame) -> DataFrame:
    """Per UTC month: blocks with difficulty and gas used, and the floored mean of each."""
    return (
        blocks.select("difficulty", "gas_used", "block_timestamp")
        .where(F.col("difficulty").isNotNull() & F.col("gas_used").isNotNull())
        .groupBy(utc_month_start("block_timestamp").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("blocks"),
            F.sum("difficulty").alias("_difficulty"),
            exact_sum("gas_used").alias("_gas_used"),
        )
        .select(
            "month",
            "blocks",
            floor_div("_difficulty", "blocks").alias("avg_difficulty"),
            floor_div("_gas_used", "blocks").alias("avg_gas_used"),
        )
    )


MONTHLY_BLOCK_STATS_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, count(*) AS blocks,
       CAST(CAST(sum(difficulty) AS HUGEINT) // count(*) AS BIGINT) AS avg_difficulty,
       CAST(CAST(sum(gas_used) AS HUGEINT) // count(*) AS BIGINT) AS avg_gas_used
FROM blocks WHERE difficulty IS NOT NULL AND gas_used IS NOT NULL GROUP BY 1
"""


@month_labelled
def monthly_gas_utilization(blocks: DataFrame) -> DataFrame:
    """Per UTC month, gas used as a fraction of the gas limit over blocks with gas used."""
    return (
        blocks.select("gas_used", "gas_limit", "block_timestamp")
        .where(F.col("gas_used").isNotNull())
        .groupBy(utc_month_start("block_timestamp").alias("month"))
        .agg(exact_sum("gas_used").alias("_used"), exact_sum("gas_limit").alias("_limit"))
        .select("month", (F.col("_used").cast("double") / F.col("_limit").cast("double")).alias("utilization"))
    )


MONTHLY_GAS_UTILIZATION_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month,
       CAST(sum(gas_used) AS DOUBLE) / CAST(sum(gas_limit) AS DOUBLE) AS utilization
FROM blocks WHERE gas_used IS NOT NULL GROUP BY 1
"""


def distinct_blocks(blocks: DataFrame, *columns: str) -> DataFrame:
    """One row per block height with the given columns (copies of a height are identical)."""
    return blocks.groupBy("block_number").agg(*[F.first(c).alias(c) for c in columns])


@month_labelled
def monthly_contract_block_stats(blocks: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per UTC month of the block, floored mean difficulty and gas used over all
    (block row, contract row) pairs with the same block number.

    Block rows and contract rows meet in one aggregation per block number, which
    counts both; copies of a height are identical, so the height contributes
    (block copies x contract rows) pairs with its difficulty and gas used.
    """
    valid = blocks.where(
        F.col("difficulty").isNotNull() & F.col("gas_used").isNotNull() & F.col("block_timestamp").isNotNull()
    ).select(
        "block_number", "difficulty", "gas_used", "block_timestamp", F.lit(1).alias("_b"), F.lit(0).alias("_c")
    )
    created = contracts.select(
        "block_number",
        F.lit(None).cast(WEI).alias("difficulty"),
        F.lit(None).cast("bigint").alias("gas_used"),
        F.lit(None).cast("bigint").alias("block_timestamp"),
        F.lit(0).alias("_b"),
        F.lit(1).alias("_c"),
    )
    per_height = (
        valid.unionByName(created)
        .groupBy("block_number")
        .agg(
            F.max("difficulty").alias("difficulty"),
            F.max("gas_used").alias("gas_used"),
            F.max("block_timestamp").alias("block_timestamp"),
            (F.sum("_b") * F.sum("_c")).alias("_pairs"),
        )
        .where(F.col("_pairs") > 0)
    )
    return (
        per_height.groupBy(utc_month_start("block_timestamp").alias("month"))
        .agg(
            F.sum(F.col("difficulty") * F.col("_pairs")).alias("_difficulty"),
            exact_sum(F.col("gas_used") * F.col("_pairs")).alias("_gas_used"),
            F.sum("_pairs").alias("_pairs"),
        )
        .select(
            "month",
            floor_div("_difficulty", "_pairs").alias("avg_difficulty"),
            floor_div("_gas_used", "_pairs").alias("avg_gas_used"),
        )
    )


MONTHLY_CONTRACT_BLOCK_STATS_SQL = """
SELECT strftime(make_timestamp(b.block_timestamp * 1000000), '%Y-%m') AS month,
       CAST(CAST(sum(b.difficulty) AS HUGEINT) // count(*) AS BIGINT) AS avg_difficulty,
       CAST(CAST(sum(b.gas_used) AS HUGEINT) // count(*) AS BIGINT) AS avg_gas_used
FROM blocks b JOIN contracts c ON b.block_number = c.block_number
WHERE b.difficulty IS NOT NULL AND b.gas_used IS NOT NULL AND b.block_timestamp IS NOT NULL
GROUP BY 1
"""


# Chosen address lists up to this size become a literal filter on the scan.
MAX_LITERAL_ADDRESSES = 10_000


@month_labelled
def contract_monthly_difficulty(tx: DataFrame, blocks: DataFrame, addresses: DataFrame) -> DataFrame:
    """For chosen recipient addresses (a one-column DataFrame `address`), the exact
    total difficulty of the blocks holding their incoming transactions, per UTC
    month of the block.  All addresses are handled in one pass.

    A list of up to MAX_LITERAL_ADDRESSES addresses is fetched and applied as a
    literal filter, which the Parquet scan evaluates; a longer one is applied by a
    join after the transfers are counted.  Transfers are counted per (address,
    block number) and block rows per height (with their number of copies) before
    the two meet, so neither a chosen address with a huge share of all transfers
    nor a heavily repeated block row concentrates in one task; each pair's
    difficulty is weighted by both counts.
    """
    chosen = addresses.select("address").distinct().limit(MAX_LITERAL_ADDRESSES + 1).collect()
    transfers = tx.select("to_address", "block_number")
    if len(chosen) <= MAX_LITERAL_ADDRESSES:
        transfers = transfers.where(F.col("to_address").isin([r.address for r in chosen if r.address is not None]))
        per_block = transfers.groupBy("to_address", "block_number").agg(F.count(F.lit(1)).alias("_tx"))
    else:
        per_block = (
            transfers.groupBy("to_address", "block_number")
            .agg(F.count(F.lit(1)).alias("_tx"))
            .join(addresses.select(F.col("address").alias("to_address")).distinct(), "to_address", "left_semi")
        )
    heights = (
        blocks.where(
            F.col("difficulty").isNotNull() & F.col("gas_used").isNotNull() & F.col("block_timestamp").isNotNull()
        )
        .groupBy("block_number")
        .agg(
            F.first("difficulty").alias("difficulty"),
            F.first("block_timestamp").alias("block_timestamp"),
            F.count(F.lit(1)).alias("_copies"),
        )
    )
    return (
        per_block.join(heights, "block_number", "inner")
        .groupBy(F.col("to_address").alias("address"), utc_month_start("block_timestamp").alias("month"))
        .agg(F.sum(F.col("difficulty") * (F.col("_tx") * F.col("_copies"))).alias("total_difficulty"))
    )


CONTRACT_MONTHLY_DIFFICULTY_SQL = """
WITH c AS (SELECT DISTINCT address FROM contracts),
t AS (SELECT to_address, sum(value) AS total FROM transactions WHERE value IS NOT NULL GROUP BY to_address),
chosen AS (
  SELECT c.address FROM c LEFT JOIN t ON c.address = t.to_address
  ORDER BY coalesce(t.total, 0) DESC, c.address LIMIT 3)
SELECT x.to_address AS address, strftime(make_timestamp(b.block_timestamp * 1000000), '%Y-%m') AS month,
       sum(b.difficulty)::DECIMAL(38,0) AS total_difficulty
FROM transactions x JOIN blocks b ON x.block_number = b.block_number
WHERE x.to_address IN (SELECT address FROM chosen)
  AND b.difficulty IS NOT NULL AND b.gas_used IS NOT NULL AND b.block_timestamp IS NOT NULL
GROUP BY 1, 2
"""


def block_tx_count_reconciliation(blocks: DataFrame, tx: DataFrame) -> DataFrame:
    """Blocks whose recorded transaction count differs from the number of distinct
    exported transaction rows pointing at them (0 included)."""
    recorded = distinct_blocks(blocks, "transaction_count")
    # De-duplicate first: partial aggregation collapses copies of a row inside
    # each task, so even a row repeated a huge number of times never reaches one
    # task as a whole; the distinct rows are then counted per block.
    found = tx.distinct().groupBy("block_number").agg(F.count(F.lit(1)).alias("found"))
    return (
        recorded.join(found, "block_number", "left")
        .select(
            "block_number",
            F.col("transaction_count").alias("recorded"),
            F.coalesce("found", F.lit(0)).cast("bigint").alias("found"),
        )
        .where(~F.col("recorded").eqNullSafe(F.col("found")))
    )


BLOCK_TX_COUNT_RECONCILIATION_SQL = """
WITH r AS (SELECT block_number, any_value(transaction_count) AS recorded FROM blocks GROUP BY block_number),
f AS (SELECT block_number, count(*) AS found FROM (SELECT DISTINCT * FROM transactions) GROUP BY block_number)
SELECT r.block_number, r.recorded, coalesce(f.found, 0) AS found
FROM r LEFT JOIN f ON r.block_number = f.block_number
WHERE r.recorded IS DISTINCT FROM coalesce(f.found, 0)
"""


def orphan_transactions(tx: DataFrame, blocks: DataFrame) -> DataFrame:
    """Block numbers referenced by transactions but absent from the blocks export.

    Transaction rows and block rows meet in one aggregation per block number.
    """
    referenced = tx.select("block_number", F.lit(1).alias("_tx"), F.lit(False).alias("_block"))
    present = blocks.select("block_number", F.lit(0).alias("_tx"), F.lit(True).alias("_block"))
    return (
        referenced.unionByName(present)
        .groupBy("block_number")
        .agg(F.sum("_tx").cast("bigint").alias("tx_rows"), F.bool_or("_block").alias("_present"))
        .where(~F.col("_present"))
        .select("block_number", "tx_rows")
    )


ORPHAN_TRANSACTIONS_SQL = """
SELECT block_number, count(*) AS tx_rows FROM transactions t
WHERE NOT EXISTS (SELECT 1 FROM blocks b WHERE b.block_number = t.block_number)
GROUP BY block_number
"""


@month_labelled
def block_interval_stats(blocks: DataFrame, heights_per_range: int = 100_000) -> DataFrame:
    """Mean seconds between consecutive exported blocks, per UTC month of the later block.

    Each block's predecessor (the next lower height present) is found per range
    of `heights_per_range` heights, without ordering the whole chain in one task.
    """
    intervals = with_predecessor(
        blocks.select("block_number", "block_timestamp"), "block_number", ["block_timestamp"], heights_per_range
    ).select("block_timestamp", (F.col("block_timestamp") - F.col("prev_block_timestamp")).alias("_interval"))
    return (
        intervals.where(F.col("_interval").isNotNull())
        .groupBy(utc_month_start("block_timestamp").alias("month"))
        .agg(F.count(F.lit(1)).alias("blocks"), F.avg(F.col("_interval").cast("double")).alias("avg_interval"))
    )


BLOCK_INTERVAL_STATS_SQL = """
WITH h AS (SELECT block_number, any_value(block_timestamp) AS ts FROM blocks GROUP BY block_number),
i AS (SELECT block_number, ts, ts - lag(ts) OVER (ORDER BY block_number) AS gap FROM h)
SELECT strftime(make_timestamp(ts * 1000000), '%Y-%m') AS month, count(*) AS blocks,
       avg(CAST(gap AS DOUBLE)) AS avg_interval
FROM i WHERE gap IS NOT NULL GROUP BY 1
"""


def fork_daily_difficulty(blocks: DataFrame, forks=DEFAULT_FORKS, days: int = 7) -> DataFrame:
    """Floored daily mean block difficulty inside each fork window (UTC midnights)."""
    ts = F.col("block_timestamp")
    return (
        blocks.select("difficulty", "block_timestamp")
        .where(F.col("difficulty").isNotNull() & in_any_window(ts, forks, days))
        .groupBy(fork_label(ts, forks, days).alias("fork_name"), utc_day(ts).alias("day"))
        .agg(F.count(F.lit(1)).alias("blocks"), F.sum("difficulty").alias("_difficulty"))
        .select("fork_name", "day", "blocks", floor_div("_difficulty", "blocks").alias("avg_difficulty"))
    )


FORK_DAILY_DIFFICULTY_SQL = """
WITH w AS (
  SELECT *, CASE
    WHEN block_timestamp > epoch(DATE '2017-10-09') AND block_timestamp < epoch(DATE '2017-10-23') THEN 'Byzantium'
    WHEN block_timestamp > epoch(DATE '2016-10-11') AND block_timestamp < epoch(DATE '2016-10-25') THEN 'Tangerine whistle'
  END AS fork_name
  FROM blocks WHERE difficulty IS NOT NULL)
SELECT fork_name, CAST(make_timestamp(block_timestamp * 1000000) AS DATE) AS day, count(*) AS blocks,
       CAST(CAST(sum(difficulty) AS HUGEINT) // count(*) AS BIGINT) AS avg_difficulty
FROM w WHERE fork_name IS NOT NULL GROUP BY 1, 2
"""


@month_labelled
def miner_concentration(blocks: DataFrame, top: int = 5) -> DataFrame:
    """How concentrated mining is each UTC month: blocks, distinct miners, the
    share of blocks credited to the `top` miners, and the Herfindahl-Hirschman
    index (sum of squared miner shares, 1 when one miner mines everything).
    All block rows count, repeats included."""
    per_miner = blocks.groupBy(utc_month_start("block_timestamp").alias("month"), "miner").agg(
        F.count(F.lit(1)).alias("n")
    )
    leaders = (
        top_k_per_group(per_miner, ["month"], "n", ["miner"], top)
        .groupBy("month")
        .agg(F.sum("n").alias("_top"))
    )
    totals = per_miner.groupBy("month").agg(
        F.sum("n").alias("blocks"),
        F.count(F.lit(1)).alias("miners"),
        F.sum(F.col("n") * F.col("n")).alias("_squares"),
    )
    return totals.join(leaders, "month").select(
        "month",
        "blocks",
        "miners",
        (F.col("_top") / F.col("blocks")).alias("top_share"),
        (F.col("_squares") / (F.col("blocks").cast("double") * F.col("blocks"))).alias("hhi"),
    )


MINER_CONCENTRATION_SQL = """
WITH m AS (
  SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, miner, count(*) AS n
  FROM blocks GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY n DESC, miner) AS rn FROM m)
SELECT month, sum(n) AS blocks, count(*) AS miners,
       sum(n) FILTER (WHERE rn <= 5) / sum(n) AS top_share,
       sum(n * n) / (CAST(sum(n) AS DOUBLE) * sum(n)) AS hhi
FROM r GROUP BY month
"""


@month_labelled
def miner_gas_limit_votes(blocks: DataFrame, heights_per_range: int = 100_000) -> DataFrame:
    """How miners move the block gas limit: per UTC month and miner, blocks
    mined, how many raised or lowered the gas limit against the previous exported
    block, and the mean change.  Blocks whose predecessor is missing from the
    export compare with the next lower height present."""
    steps = with_predecessor(
        blocks.select("block_number", "miner", "gas_limit", "block_timestamp"),
        "block_number",
        ["miner", "gas_limit", "block_timestamp"],
        heights_per_range,
    ).where(F.col("prev_gas_limit").isNotNull())
    change = F.col("gas_limit") - F.col("prev_gas_limit")
    return steps.groupBy(utc_month_start("block_timestamp").alias("month"), "miner").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count(F.when(change > 0, 1)).alias("raised"),
        F.count(F.when(change < 0, 1)).alias("lowered"),
        F.avg(change.cast("double")).alias("avg_change"),
    )


MINER_GAS_LIMIT_VOTES_SQL = """
WITH h AS (SELECT DISTINCT block_number, miner, gas_limit, block_timestamp FROM blocks),
s AS (SELECT *, gas_limit - lag(gas_limit) OVER (ORDER BY block_number) AS change FROM h)
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, miner, count(*) AS blocks,
       count(*) FILTER (WHERE change > 0) AS raised, count(*) FILTER (WHERE change < 0) AS lowered,
       avg(CAST(change AS DOUBLE)) AS avg_change
FROM s WHERE change IS NOT NULL GROUP BY 1, 2
"""


def _per_height_with_transactions(blocks: DataFrame, tx: DataFrame, block_columns: list[str], tx_measures: dict) -> DataFrame:
    """One row per exported block height: the chosen block columns plus sums of
    per-transaction measures over the transaction rows pointing at it.

    Block rows and transaction rows meet in one aggregation keyed by height, so
    a height's transactions collapse to one partial row per task before the
    shuffle; no raw transaction row is joined.  Heights absent from the blocks
    export are dropped.  `tx_measures` maps an output name to a (column, type)
    pair; a transaction contributes to a measure only where its column is not
    null, and `tx_count` counts the transactions with every measure present.
    Bigint measures are summed exactly through `exact_sum`.  Block columns should
    be numeric: string aggregation buffers would turn the hash aggregation into a
    sort of every transaction row."""
    present = F.lit(True)
    for column, _ in tx_measures.values():
        present = present & column.isNotNull()
    from_blocks = blocks.select(
        "block_number",
        *block_columns,
        *[F.lit(None).cast(kind).alias(name) for name, (_, kind) in tx_measures.items()],
        F.lit(0).alias("_n"),
        F.lit(True).alias("_block"),
    )
    from_tx = tx.where(present).select(
        "block_number",
        *[F.lit(None).cast(blocks.schema[c].dataType).alias(c) for c in block_columns],
        *[column.cast(kind).alias(name) for name, (column, kind) in tx_measures.items()],
        F.lit(1).alias("_n"),
        F.lit(False).alias("_block"),
    )
    return (
        from_blocks.unionByName(from_tx)
        .groupBy("block_number")
        .agg(
            *[F.max(c).alias(c) for c in block_columns],
            *[
                (exact_sum(name) if kind == "bigint" else F.sum(name)).alias(name)
                for name, (_, kind) in tx_measures.items()
            ],
            F.sum("_n").cast("bigint").alias("tx_count"),
            F.bool_or("_block").alias("_block"),
        )
        .where(F.col("_block"))
        .drop("_block")
    )


def miner_fee_ceiling(blocks: DataFrame, tx: DataFrame) -> DataFrame:
    """Per miner: distinct block heights credited to it, the transactions in
    those blocks with gas and gas price, and the exact sum of gas allowance times
    gas price over them, the most its blocks' senders offered in fees (the export
    has no gas actually used per transaction, so this is an upper bound).
    Transactions whose block is missing from the blocks export are left out.

    Transactions collapse to one row per height in a hash aggregation before
    they meet the blocks, so the join pairs two tables of one row per height."""
    fees = (
        tx.where(F.col("gas").isNotNull() & F.col("gas_price").isNotNull())
        .groupBy("block_number")
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.sum(F.col("gas").cast(WEI) * F.col("gas_price").cast(WEI)).alias("_fee"),
        )
    )
    # Copies of a height are identical, so distinct (height, miner) pairs are the
    # heights; a string key keeps this a hash aggregation.
    heights = blocks.select("block_number", "miner").distinct()
    return (
        heights.join(fees, "block_number", "left")
        .groupBy("miner")
        .agg(
            F.count(F.lit(1)).alias("blocks"),
            F.coalesce(F.sum("tx_count"), F.lit(0)).cast("bigint").alias("tx_count"),
            F.coalesce(F.sum("_fee"), F.lit(0).cast(WEI)).alias("fee_ceiling"),
        )
    )


MINER_FEE_CEILING_SQL = """
WITH b AS (SELECT block_number, any_value(miner) AS miner FROM blocks GROUP BY block_number),
t AS (SELECT block_number, count(*) AS n,
             sum(CAST(gas AS DECIMAL(38,0)) * CAST(gas_price AS DECIMAL(38,0))) AS fee
      FROM transactions WHERE gas IS NOT NULL AND gas_price IS NOT NULL GROUP BY block_number)
SELECT b.miner, count(*) AS blocks, coalesce(sum(t.n), 0) AS tx_count,
       coalesce(sum(t.fee), 0)::DECIMAL(38,0) AS fee_ceiling
FROM b LEFT JOIN t ON b.block_number = t.block_number GROUP BY b.miner
"""


def gas_price_by_block_fullness(blocks: DataFrame, tx: DataFrame) -> DataFrame:
    """Whether senders pay more when blocks are full: blocks grouped into bands
    of gas used over gas limit, 10 percentage points wide (`fullness_band` is the
    band's lower bound in percent, 100 for exactly full blocks), with the blocks
    in each band, their transactions with a gas price, and the floored mean of
    those prices (null for a band without priced transactions).  Blocks without
    gas used or with a gas limit that is not positive are left out."""
    heights = _per_height_with_transactions(
        blocks.select("block_number", "gas_used", "gas_limit"),
        tx,
        ["gas_used", "gas_limit"],
        {"_price": (F.col("gas_price"), "bigint")},
    ).where(F.col("gas_used").isNotNull() & (F.col("gas_limit") > 0))
    band = floor_div(F.col("gas_used").cast(WEI) * 10, F.col("gas_limit")) * 10
    return (
        heights.groupBy(band.alias("fullness_band"))
        .agg(
            F.count(F.lit(1)).alias("blocks"),
            F.sum("tx_count").cast("bigint").alias("tx_count"),
            F.sum("_price").alias("_price"),
        )
        .select(
            "fullness_band",
            "blocks",
            "tx_count",
            F.when(F.col("tx_count") > 0, floor_div("_price", "tx_count")).alias("avg_gas_price"),
        )
    )


GAS_PRICE_BY_BLOCK_FULLNESS_SQL = """
WITH b AS (SELECT block_number, any_value(gas_used) AS gas_used, any_value(gas_limit) AS gas_limit
           FROM blocks GROUP BY block_number),
t AS (SELECT block_number, count(*) AS n, sum(CAST(gas_price AS HUGEINT)) AS p
      FROM transactions WHERE gas_price IS NOT NULL GROUP BY block_number),
j AS (SELECT CAST(b.gas_used AS HUGEINT) * 10 AS u, b.gas_limit AS l, t.n, t.p
      FROM b LEFT JOIN t ON b.block_number = t.block_number
      WHERE b.gas_used IS NOT NULL AND b.gas_limit > 0),
g AS (SELECT CAST((u - (((u % l) + l) % l)) // l AS BIGINT) * 10 AS fullness_band,
             count(*) AS blocks, coalesce(sum(n), 0) AS tx_count, sum(p) AS p
      FROM j GROUP BY 1)
SELECT fullness_band, blocks, tx_count,
       CASE WHEN tx_count > 0 THEN CAST((p - (((p % tx_count) + tx_count) % tx_count)) // tx_count AS BIGINT) END
         AS avg_gas_price
FROM g
"""
