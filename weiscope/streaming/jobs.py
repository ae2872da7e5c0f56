"""Streaming jobs.

Each `start_*` function starts a streaming query from a source folder into an
output folder with a checkpoint folder and returns the running query; stopping
it and starting it again with the same folders resumes where it stopped, with no
row lost or counted twice.  `available_now=True` processes what is there and
stops.  The `read_*` functions return a job's current result table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from weiscope.functions import exact_sum, floor_div, month_label, utc_day, utc_month_start
from weiscope.operators.joins import sized_broadcast
from weiscope.schemas import BLOCKS, EXPORT_LINES, QUARANTINE, TRANSACTIONS, WEI
from weiscope.sources import export_lines
from weiscope.streaming.io import (
    BATCH_COL,
    batch_writer,
    ensure_batch_table,
    read_batches,
    read_latest,
    stream_folder,
    write_batch_partition,
)

MONTHLY_COUNT_SCHEMA = T.StructType(
    [T.StructField("month", T.StringType()), T.StructField("tx_count", T.LongType())]
)
RECIPIENT_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("to_address", T.StringType()),
        T.StructField("tx_count", T.LongType()),
        T.StructField("total_value", WEI),
    ]
)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def _start_batches(df: DataFrame, write_batch, checkpoint: str, available_now: bool, mode: str) -> StreamingQuery:
    """Start a query whose micro-batches are handed to `write_batch`."""
    writer = df.writeStream.outputMode(mode).foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def _start_files(df: DataFrame, output: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a query appending to Parquet files; the sink's log commits each batch once."""
    writer = df.writeStream.outputMode("append").format("parquet").option("path", output)
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now).start()


def start_monthly_transaction_count(
    spark: SparkSession, source: str, output: str, checkpoint: str, file_glob: str | None = None,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running transaction counts per UTC month.  No watermark: a row, however
    late, still counts in its own month; the state holds one row per month."""
    tx = stream_folder(spark, source, TRANSACTIONS, file_glob, max_files_per_trigger)
    counts = (
        tx.where(F.col("block_timestamp").isNotNull())
        .groupBy(utc_month_start("block_timestamp").alias("month"))
        .agg(F.count(F.lit(1)).alias("tx_count"))
    )
    ensure_batch_table(spark, output, MONTHLY_COUNT_SCHEMA)
    labelled = batch_writer((output, lambda b: b.withColumn("month", month_label("month"))))
    return _start_batches(counts, labelled, checkpoint, available_now, "update")


def read_monthly_transaction_count(spark: SparkSession, output: str) -> DataFrame:
    """Current monthly counts: the newest row per month in the output."""
    return read_latest(spark, output, MONTHLY_COUNT_SCHEMA, ["month"])


def start_recipient_totals(
    spark: SparkSession, source: str, output: str, checkpoint: str, file_glob: str | None = None,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running row counts and exact value totals per recipient; each micro-batch
    writes the recipients it changed.  State grows with the number of distinct
    recipients, so large deployments should use the RocksDB state store."""
    tx = stream_folder(spark, source, TRANSACTIONS, file_glob, max_files_per_trigger)
    totals = (
        tx.where(F.col("to_address").isNotNull())
        .groupBy("to_address")
        .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("value").alias("_value"))
        .select("to_address", "tx_count", F.coalesce("_value", F.lit(0).cast(WEI)).alias("total_value"))
    )
    ensure_batch_table(spark, output, RECIPIENT_TOTALS_SCHEMA)
    return _start_batches(totals, batch_writer((output, lambda b: b)), checkpoint, available_now, "update")


def read_recipient_totals(spark: SparkSession, output: str) -> DataFrame:
    """Current totals: the newest row per recipient in the output."""
    return read_latest(spark, output, RECIPIENT_TOTALS_SCHEMA, ["to_address"])


def start_scam_transfers(
    spark: SparkSession, source: str, scams: DataFrame, output: str, checkpoint: str,
    file_glob: str | None = None, available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append one alert row per (non-zero transfer, scam listing) with equal
    recipient and address.  The scam list is a static lookup joined to each
    micro-batch; the file sink commits each batch exactly once."""
    tx = stream_folder(spark, source, TRANSACTIONS, file_glob, max_files_per_trigger)
    listings = sized_broadcast(scams.select(F.col("address").alias("to_address"), "category", "status"))
    alerts = (
        tx.where(F.col("value").isNotNull() & (F.col("value") != 0))
        .join(listings, "to_address", "inner")
        .select("block_number", "from_address", "to_address", "value", "block_timestamp", "category", "status")
    )
    return _start_files(alerts, output, checkpoint, available_now)


SCAM_ALERT_SCHEMA = T.StructType(
    [f for f in TRANSACTIONS.fields if f.name in ("block_number", "from_address", "to_address", "value", "block_timestamp")]
    + [T.StructField("category", T.StringType()), T.StructField("status", T.StringType())]
)


def read_scam_transfers(spark: SparkSession, output: str) -> DataFrame:
    """All alerts committed to the file sink so far."""
    return spark.read.schema(SCAM_ALERT_SCHEMA).parquet(output)


def start_line_ingest(
    spark: SparkSession, source: str, typed_output: str, quarantine_output: str, checkpoint: str,
    file_glob: str | None = None, available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Parse transaction lines as their files land; accepted rows go to the typed
    table, refused lines (header, field_count) to the quarantine, both per
    micro-batch so a replayed batch is written once."""
    lines = stream_folder(spark, source, EXPORT_LINES, file_glob, max_files_per_trigger)

    def typed(batch: DataFrame) -> DataFrame:
        return export_lines.ingest_lines(batch, "transactions")[0]

    def refused(batch: DataFrame) -> DataFrame:
        return export_lines.ingest_lines(batch, "transactions")[1]

    ensure_batch_table(spark, typed_output, TYPED_TRANSACTION_LINES_SCHEMA)
    ensure_batch_table(spark, quarantine_output, QUARANTINE)
    both = batch_writer((typed_output, typed), (quarantine_output, refused))
    return _start_batches(lines, both, checkpoint, available_now, "append")


TYPED_TRANSACTION_LINES_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("line_no", T.LongType())] + TRANSACTIONS.fields
)


def read_line_ingest(spark: SparkSession, typed_output: str) -> DataFrame:
    """All typed transaction rows the line-ingest stream has written."""
    return read_batches(spark, typed_output, TYPED_TRANSACTION_LINES_SCHEMA).drop("_batch")


def start_daily_gas_price_watermark(
    spark: SparkSession, source: str, output: str, checkpoint: str, lateness: str = "1 day",
    file_glob: str | None = None, available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Floored daily mean gas price per UTC day, emitted once a day is closed:
    when the watermark (latest event time seen minus `lateness`) passes the end
    of the day.  Rows arriving after their day closed are dropped."""
    tx = stream_folder(spark, source, TRANSACTIONS, file_glob, max_files_per_trigger)
    daily = (
        tx.where(F.col("gas_price").isNotNull() & F.col("block_timestamp").isNotNull())
        .withColumn("event_time", F.timestamp_seconds("block_timestamp"))
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day"))
        .agg(exact_sum("gas_price").alias("_total"), F.count(F.lit(1)).alias("tx_count"))
        .select(
            utc_day(F.unix_seconds(F.col("window.start"))).alias("day"),
            floor_div("_total", "tx_count").alias("avg_gas_price"),
            "tx_count",
        )
    )
    return _start_files(daily, output, checkpoint, available_now)


DAILY_GAS_PRICE_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("avg_gas_price", T.LongType()),
        T.StructField("tx_count", T.LongType()),
    ]
)


def read_daily_gas_price_watermark(spark: SparkSession, output: str) -> DataFrame:
    """The days closed so far, with their floored mean gas price."""
    return spark.read.schema(DAILY_GAS_PRICE_SCHEMA).parquet(output)


MINED_TRANSACTION_SCHEMA = T.StructType(
    [f for f in TRANSACTIONS.fields if f.name in ("block_number", "from_address", "to_address", "value", "block_timestamp")]
    + [f for f in BLOCKS.fields if f.name in ("miner", "difficulty")]
)
_MINER_SCHEMA = T.StructType([f for f in BLOCKS.fields if f.name in ("block_number", "miner", "difficulty")])
_WAITING_SCHEMA = T.StructType(MINED_TRANSACTION_SCHEMA.fields[:5])


def start_transactions_with_miner(
    spark: SparkSession, transactions: str, blocks: str, output: str, checkpoint: str,
    transactions_glob: str | None = None, blocks_glob: str | None = None,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every transaction with the miner and difficulty of its block, as soon as both
    have arrived, in either order and however far apart.

    `output` gets three tables, each written per micro-batch: the `matched` rows, the blocks
    seen so far and the transactions that were `waiting` for their block on arrival.  A
    micro-batch only looks at what earlier ones wrote, and a block counts as new once, so
    a repeated micro-batch writes the same rows again and nothing is matched twice.  Nothing
    is kept in the stream's own state.
    """
    tx = stream_folder(spark, transactions, TRANSACTIONS, transactions_glob, max_files_per_trigger)
    mined = stream_folder(spark, blocks, BLOCKS, blocks_glob, max_files_per_trigger)
    names = _WAITING_SCHEMA.fieldNames()
    no_block = [F.lit(None).cast(f.dataType).alias(f.name) for f in MINED_TRANSACTION_SCHEMA.fields[5:]]
    no_tx = [F.lit(None).cast(f.dataType).alias(f.name) for f in _WAITING_SCHEMA.fields[1:]]
    both = tx.select(*names, *no_block, F.lit(False).alias("_is_block")).unionByName(
        mined.select("block_number", *no_tx, "miner", "difficulty", F.lit(True).alias("_is_block"))
    )
    tables = {
        "matched": (f"{output}/matched", MINED_TRANSACTION_SCHEMA),
        "blocks": (f"{output}/blocks", _MINER_SCHEMA),
        "waiting": (f"{output}/waiting", _WAITING_SCHEMA),
    }
    for path, schema in tables.values():
        ensure_batch_table(spark, path, schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        def earlier(name: str) -> DataFrame:
            return read_batches(batch.sparkSession, *tables[name]).where(F.col(BATCH_COL) < batch_id).drop(BATCH_COL)

        batch.persist()
        try:
            arrived = batch.where(~F.col("_is_block")).select(*names)
            new = batch.where("_is_block").select(*_MINER_SCHEMA.fieldNames()).dropDuplicates(["block_number"])
            new = new.join(earlier("blocks").select("block_number"), "block_number", "left_anti")
            write_batch_partition(new, tables["blocks"][0], batch_id)
            new = read_batches(batch.sparkSession, *tables["blocks"]).where(F.col(BATCH_COL) == batch_id).drop(BATCH_COL)
            known = earlier("blocks").unionByName(new)
            write_batch_partition(arrived.join(known, "block_number", "left_anti").select(*names), tables["waiting"][0], batch_id)
            matched = arrived.join(known, "block_number").unionByName(earlier("waiting").join(new, "block_number"))
            write_batch_partition(matched.select(*MINED_TRANSACTION_SCHEMA.fieldNames()), tables["matched"][0], batch_id)
        finally:
            batch.unpersist()

    return _start_batches(both, write, checkpoint, available_now, "append")


def read_transactions_with_miner(spark: SparkSession, output: str) -> DataFrame:
    """All transactions matched with their block so far."""
    return read_batches(spark, f"{output}/matched", MINED_TRANSACTION_SCHEMA).drop(BATCH_COL)


STREAM_TRANSACTIONS_WITH_MINER_SQL = """
SELECT t.block_number, t.from_address, t.to_address, t.value, t.block_timestamp, b.miner, b.difficulty
FROM transactions t
JOIN (SELECT block_number, any_value(miner) AS miner, any_value(difficulty) AS difficulty FROM blocks GROUP BY 1) b
  ON t.block_number = b.block_number
"""


# DuckDB reference SQL for the final content of the streaming results (the
# watermark job has none: what it drops depends on arrival order).
STREAM_SCAM_TRANSFERS_SQL = """
SELECT t.block_number, t.from_address, t.to_address, t.value, t.block_timestamp, s.category, s.status
FROM transactions t JOIN scams s ON t.to_address = s.address
WHERE t.value IS NOT NULL AND t.value <> 0
"""
