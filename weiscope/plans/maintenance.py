"""Keeping the stored tables in shape: a month-partitioned copy of the
transactions, removal of rows the export delivered twice, and merging newly
landed block lines into the blocks table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weiscope.checkpoints import checkpointed
from weiscope.functions import utc_month
from weiscope.schemas import BLOCKS, TRANSACTIONS


def with_month(tx: DataFrame) -> DataFrame:
    """Transactions with their UTC 'yyyy-MM' month (null without a timestamp)."""
    return tx.withColumn("month", utc_month("block_timestamp"))


def write_transactions_by_month(tx: DataFrame, path: str) -> DataFrame:
    """Write the transactions as Parquet partitioned by month and return the table as read back.

    Rows are rebalanced by month first: small months, and rows without one, end up in a
    few files, and Spark splits months that are too large for one.
    Rows without a timestamp land in the default (null) partition.  Queries on
    the table that filter on `month` read only the matching folders.
    """
    with_month(tx).hint("rebalance", "month").write.mode("errorifexists").partitionBy("month").parquet(path)
    return read_transactions_by_month(tx.sparkSession, path)


def read_transactions_by_month(spark, path: str) -> DataFrame:
    """The month-partitioned transactions table at `path`, with its `month` column."""
    schema = T.StructType(TRANSACTIONS.fields + [T.StructField("month", T.StringType())])
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def dedup_transactions(tx: DataFrame) -> DataFrame:
    """One row per distinct transaction row; nulls compare equal, strings verbatim."""
    return tx.select(*TRANSACTIONS.fieldNames()).distinct()


def upsert_blocks(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge block updates into block rows, one row per height.

    `updates` carries the block columns plus `landed_at`, `path` and `line_no`;
    per height the newest update (latest landed_at, then greatest path, then
    greatest line_no) replaces the target row whole, nulls included.  Heights
    without updates keep their row; new heights are inserted.  Applying the same
    updates again gives the same result.
    """
    cols = BLOCKS.fieldNames()
    others = [c for c in cols if c != "block_number"]
    newest = (
        updates.where(F.col("block_number").isNotNull())
        .groupBy("block_number")
        .agg(F.max(F.struct("landed_at", "path", "line_no", *others)).alias("_u"))
        .select("block_number", *[F.col(f"_u.{c}").alias(c) for c in others])
    )
    current = target.groupBy("block_number").agg(*[F.first(c).alias(c) for c in others])
    u, t = newest.alias("u"), current.alias("t")
    merged = u.join(t, F.col("u.block_number") == F.col("t.block_number"), "full_outer")
    has_update = F.col("u.block_number").isNotNull()
    return merged.select(
        F.coalesce(F.col("u.block_number"), F.col("t.block_number")).alias("block_number"),
        *[F.when(has_update, F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in others],
    )


HEIGHTS_PER_PARTITION = 100_000


def _height_range() -> "F.Column":
    return F.floor(F.col("block_number") / HEIGHTS_PER_PARTITION).alias("height_range")


def create_blocks_table(blocks: DataFrame, path: str) -> None:
    """Write one row per block height as a Parquet table partitioned by height range."""
    one_per_height = blocks.groupBy("block_number").agg(
        *[F.first(c).alias(c) for c in BLOCKS.fieldNames() if c != "block_number"]
    )
    one_per_height.select(*BLOCKS.fieldNames(), _height_range()).write.mode("errorifexists").partitionBy(
        "height_range"
    ).parquet(path)


def read_blocks_table(spark: SparkSession, path: str) -> DataFrame:
    """The blocks table at `path`, with its `height_range` partition column."""
    schema = T.StructType(BLOCKS.fields + [T.StructField("height_range", T.LongType())])
    return spark.read.schema(schema).parquet(path)


def merge_blocks_into_table(spark: SparkSession, path: str, updates: DataFrame) -> None:
    """Merge block updates into the blocks table at `path` in place.

    Only the height ranges that receive updates are read, merged and rewritten
    (dynamic partition overwrite); other ranges are untouched.  The merged
    ranges are checkpointed first, so the rewrite does not read the files it is
    replacing.  Running the same merge twice leaves the table as after the first.
    """
    ranges = updates.where(F.col("block_number").isNotNull()).select(_height_range()).distinct()
    affected = read_blocks_table(spark, path).join(ranges, "height_range", "left_semi")
    merged = upsert_blocks(affected.drop("height_range"), updates).select(*BLOCKS.fieldNames(), _height_range())
    checkpointed(merged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "height_range"
    ).parquet(path)


TRANSACTIONS_BY_MONTH_TABLE_SQL = """
SELECT *, strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month FROM transactions
"""

DEDUP_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM transactions"

BLOCKS_UPSERT_SQL = """
WITH f AS (
  SELECT path, line_no, landed_at, string_split(regexp_replace(line, '\\r$', ''), ',') AS a
  FROM export_lines WHERE starts_with(path, 'landing/blocks/')),
p AS (
  SELECT path, line_no, landed_at,
    CASE WHEN regexp_full_match(a[1], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(a[1]) AS BIGINT) END AS block_number,
    a[2] AS hash, a[3] AS miner,
    CASE WHEN regexp_full_match(a[4], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(a[4]) AS DECIMAL(38,0)) END AS difficulty,
    CASE WHEN regexp_full_match(a[5], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(a[5]) AS BIGINT) END AS size,
    CASE WHEN regexp_full_match(a[6], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(a[6]) AS BIGINT) END AS gas_limit,
    CASE WHEN regexp_full_match(a[7], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(a[7]) AS BIGINT) END AS gas_used,
    CASE WHEN regexp_full_match(a[8], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(a[8]) AS BIGINT) END AS block_timestamp,
    CASE WHEN regexp_full_match(a[9], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(a[9]) AS BIGINT) END AS transaction_count
  FROM f WHERE len(a) = 9 AND regexp_replace(a[1], '^' || chr(65279), '') <> 'number'),
u AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY block_number ORDER BY landed_at DESC, path DESC, line_no DESC) AS rn
    FROM p WHERE block_number IS NOT NULL) WHERE rn = 1),
t AS (SELECT DISTINCT * FROM blocks)
SELECT block_number, hash, miner, difficulty, size, gas_limit, gas_used, block_timestamp, transaction_count FROM u
UNION ALL
SELECT * FROM t WHERE block_number NOT IN (SELECT block_number FROM u)
"""
