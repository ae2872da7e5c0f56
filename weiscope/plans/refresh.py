"""A monthly overview that is brought up to date file by file.

The stored table holds partial sums (counts and exact totals) for every month and every
file that added to it, partitioned by month.  Applying a file replaces what the same file
added before, so a repeated run changes nothing, files may come in any order, and a run that
broke off is simply started again.  Only the folders of the months concerned are rewritten,
and no transaction is read twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weiscope.checkpoints import checkpointed
from weiscope.functions import exact_mean, exact_sum, month_label, utc_month_start
from weiscope.schemas import WEI

BASE = ""  # the file name of what the table was created from
NO_MONTH = "none"  # times outside the calendar

PARTIAL_SUMS = T.StructType(
    [T.StructField("file", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("tx_count", "values", "prices")]
    + [T.StructField(c, WEI) for c in ("value_sum", "price_sum")]
    + [T.StructField("month", T.StringType())]
)


def _partial_sums(tx: DataFrame) -> DataFrame:
    return (
        tx.where(F.col("block_timestamp").isNotNull())
        .groupBy("file", utc_month_start("block_timestamp").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.count("value").alias("values"),
            F.count("gas_price").alias("prices"),
            F.sum("value").alias("value_sum"),
            exact_sum("gas_price").alias("price_sum"),
        )
        .withColumn("month", F.coalesce(month_label("month"), F.lit(NO_MONTH)))
        .select(*PARTIAL_SUMS.fieldNames())
    )


def _stored_sums(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PARTIAL_SUMS).parquet(path)


def create_monthly_overview(tx: DataFrame, path: str) -> None:
    """Store the partial sums of the transactions at `path`, a new folder."""
    sums = _partial_sums(tx.withColumn("file", F.lit(BASE)))
    sums.write.mode("errorifexists").partitionBy("month").parquet(path)


def apply_files(rows: DataFrame, path: str) -> None:
    """Add newly landed transactions to the stored sums at `path`.

    `rows` has the transaction columns and the `file` that each row came from; all rows of
    a file must be there.  Files applied before are replaced, also in months that a new
    delivery of the file no longer touches.
    """
    spark = rows.sparkSession
    new = checkpointed(_partial_sums(rows))
    stored = _stored_sums(spark, path)
    files = rows.select("file").distinct()
    months = new.select("month").union(stored.join(files, "file", "left_semi").select("month")).distinct()
    others = stored.join(months, "month", "left_semi").join(files, "file", "left_anti")
    # A month left without any file keeps an empty row, so that its folder is replaced too.
    empty = months.select(
        F.lit(None).cast("string").alias("file"), *[F.lit(0).cast(f.dataType).alias(f.name) for f in PARTIAL_SUMS.fields[1:-1]], "month"
    )
    merged = others.where(F.col("file").isNotNull()).unionByName(new).unionByName(empty)
    checkpointed(merged.repartition("month")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "month"
    ).parquet(path)


def read_monthly_overview(spark: SparkSession, path: str) -> DataFrame:
    """Transactions, mean value and mean gas price per UTC month, and how many of the
    transactions files have added since the table was created."""
    added = F.when(F.col("file") != BASE, F.col("tx_count")).otherwise(0)
    totals = _stored_sums(spark, path).groupBy("month").agg(
        *[F.sum(f.name).alias(f.name) for f in PARTIAL_SUMS.fields[1:-1]], F.sum(added).alias("new_rows")
    )
    return totals.where(F.col("tx_count") > 0).select(
        F.nullif("month", F.lit(NO_MONTH)).alias("month"),
        "tx_count",
        exact_mean("value_sum", "values").alias("avg_value"),
        exact_mean("price_sum", "prices").alias("avg_gas_price"),
        "new_rows",
    )


MONTHLY_REPORT_REFRESH_SQL = """
WITH f AS (SELECT string_split(regexp_replace(line, '\\r$', ''), ',') AS a
           FROM export_lines WHERE starts_with(path, 'landing/transactions/')),
n AS (
  SELECT CASE WHEN regexp_full_match(a[4], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(a[4]) AS DECIMAL(38,0)) END AS value,
         CASE WHEN regexp_full_match(a[6], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(a[6]) AS BIGINT) END AS gas_price,
         CASE WHEN regexp_full_match(a[7], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(a[7]) AS BIGINT) END AS block_timestamp
  FROM f WHERE len(a) = 7 AND regexp_replace(a[1], '^' || chr(65279), '') <> 'block_number'),
t AS (SELECT value, gas_price, block_timestamp, 0 AS new FROM transactions UNION ALL SELECT *, 1 FROM n)
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, count(*) AS tx_count,
       CAST(CAST(sum(value) AS VARCHAR) AS DOUBLE) / count(value) AS avg_value,
       CAST(CAST(sum(gas_price) AS VARCHAR) AS DOUBLE) / count(gas_price) AS avg_gas_price,
       CAST(sum(new) AS BIGINT) AS new_rows
FROM t WHERE block_timestamp IS NOT NULL GROUP BY 1
"""
