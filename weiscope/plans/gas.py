"""What gas costs and who burns it: advice on prices, and the gas used by each contract."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weiscope.operators.sequence import running_total
from weiscope.schemas import WEI

PAST_BLOCKS = 200
ADVICE = {"low": 35, "standard": 60, "fast": 90}
POSITIONS_PER_TASK = 20_000


def gas_price_advice(tx: DataFrame, past_blocks: int = PAST_BLOCKS, per_task: int = POSITIONS_PER_TASK) -> DataFrame:
    """For every block, the gas price that was enough for 35, 60 and 90 % of the blocks before it.

    A block's `entry_price` is the lowest price above zero that it accepted; blocks without one
    are left out.  Blocks are numbered without gaps and cut into stretches of `per_task`; each
    stretch also gets the last `past_blocks` of the one before, so none needs a global sort.
    """
    per_task = max(per_task, past_blocks)
    entries = tx.where(F.col("gas_price") > 0).groupBy("block_number").agg(F.min("gas_price").alias("entry_price"))
    numbered = running_total(
        entries.select("block_number", "entry_price", F.lit(1).cast("long").alias("_place"), F.lit(0).alias("_chain")),
        "_chain", "block_number", ["_place"], per_task,
    )
    own = F.floor(F.col("_place") / per_task)
    stretches = F.array_distinct(F.array(own, F.floor((F.col("_place") + past_blocks) / per_task)))
    dealt = numbered.select("block_number", "entry_price", own.alias("_own"), F.explode(stretches).alias("_stretch"))
    before = Window.partitionBy("_stretch").orderBy("block_number").rowsBetween(-past_blocks, -1)
    past = dealt.withColumn("_past", F.sort_array(F.collect_list("entry_price").over(before))).where(F.col("_own") == F.col("_stretch"))

    def enough_for(percent: int) -> Column:
        """The price at position ceil(percent / 100 * n), in whole numbers; null without a past."""
        position = F.floor((F.size("_past") * percent + 99) / 100).cast("int")
        return F.when(F.size("_past") > 0, F.get("_past", position - 1))

    return past.select("block_number", "entry_price", *[enough_for(p).alias(name) for name, p in ADVICE.items()])


GAS_PRICE_ADVICE_SQL = """
WITH e AS (SELECT block_number, min(gas_price) AS entry_price FROM transactions WHERE gas_price > 0 GROUP BY 1),
p AS (SELECT *, list_sort(list(entry_price) OVER (ORDER BY block_number ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING)) AS past FROM e)
SELECT block_number, entry_price, past[(35 * len(past) + 99) // 100] AS low,
       past[(60 * len(past) + 99) // 100] AS standard, past[(90 * len(past) + 99) // 100] AS fast
FROM p
"""


def contract_gas_consumption(receipts: DataFrame, tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Gas used and fees paid by the transactions sent to each contract.

    Receipts don't name the recipient.  It is taken from the transactions with the same block,
    sender and gas price, if all of these went to one address.  Receipts that can't be told that
    way, or that belong to no listed contract, form the row with a null address, so that no gas
    is lost.
    """
    match = ["block_number", "from_address", "gas_price"]
    fee = F.col("gas_used").cast(WEI) * F.col("gas_price").cast(WEI)
    used = (
        receipts.select("transaction_index", "gas_used", *match)
        .distinct()
        .groupBy(*match)
        .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("gas_used").alias("gas_used"), F.sum(fee).alias("total_fees"))
    )
    recipients = (
        tx.select(*match, "to_address")
        .distinct()
        .groupBy(*match)
        .agg(F.count(F.lit(1)).alias("_recipients"), F.max("to_address").alias("to_address"))
        .where(F.col("_recipients") == 1)
    )
    sums = [F.sum(c).alias(c) for c in ("tx_count", "gas_used", "total_fees")]
    # One row per recipient meets the contracts, however busy it is.
    per_recipient = used.join(recipients, match, "left").groupBy("to_address").agg(*sums)
    listed = contracts.select(F.col("address").alias("to_address"), F.col("address")).distinct()
    return (
        per_recipient.join(listed, "to_address", "left")
        .groupBy("address")
        .agg(*sums)
        .select(
            "address", "tx_count", F.coalesce("gas_used", F.lit(0)).alias("gas_used"),
            F.coalesce("total_fees", F.lit(0)).cast(WEI).alias("total_fees"),
        )
    )


CONTRACT_GAS_CONSUMPTION_SQL = """
WITH r AS (SELECT DISTINCT block_number, transaction_index, from_address, gas_used, gas_price FROM receipts),
t AS (
  SELECT block_number, from_address, gas_price, min(to_address) AS recipient FROM transactions
  GROUP BY 1, 2, 3 HAVING count(DISTINCT to_address) = 1 AND count(to_address) = count(*))
SELECT c.address, count(*) AS tx_count, coalesce(sum(gas_used), 0)::BIGINT AS gas_used,
       coalesce(sum(CAST(gas_used AS HUGEINT) * gas_price), 0)::DECIMAL(38,0) AS total_fees
FROM r LEFT JOIN t USING (block_number, from_address, gas_price)
LEFT JOIN (SELECT DISTINCT address FROM contracts) c ON c.address = t.recipient
GROUP BY 1
"""
