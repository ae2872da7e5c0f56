"""Writing results.

Each saved result goes to a fresh folder `<root>/<name>/run-<time>-<id>`, so a
run never overwrites or deletes anything an earlier run wrote.  The root is the
session setting `spark.weiscope.results.dir`, or else the SQL warehouse folder;
on a cluster either must name shared storage.
"""

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

RESULTS_DIR_CONF = "spark.weiscope.results.dir"


def results_root(spark: SparkSession) -> str:
    """Folder under which result tables are written (see the module description)."""
    root = spark.conf.get(RESULTS_DIR_CONF, None)
    if root is None:
        # Mounted shared storage looks like a local folder, so the path can't tell whether executors share it.
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_result_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of result `name`; never an existing one."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{results_root(spark)}/{name}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def write_result(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> None:
    """Write `df` as part files in `fmt` (parquet, csv or json) to a new folder.

    The write fails if the folder already exists.  With `partition_by`, rows are
    split into one sub-folder per value (null values get their own folder).
    """
    writer = df.write.format(fmt).mode("errorifexists")
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def save_result(
    df: DataFrame,
    name: str,
    partition_by: list[str] | None = None,
    sort_by: list[str | Column] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Write a result table under the results root and return it as read back.

    Reading back gives callers a short lineage and the stored types.  With
    `sort_by` the files hold the rows in that order, and so does the returned table.
    """
    spark = df.sparkSession
    path = new_result_path(spark, name)
    df = df.orderBy(*sort_by) if sort_by else df
    write_result(df, path, fmt=fmt, partition_by=partition_by)
    reader = spark.read.format(fmt).schema(df.schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    back = reader.load(path).select(*df.columns)
    return back.orderBy(*sort_by) if sort_by else back
