"""Typed readers of the ledger tables stored as Parquet.

Every reader applies the explicit schema from `weiscope.schemas`, so nothing is
inferred and a file with a drifted schema fails loudly instead of silently
changing types.  Projection and filters applied later reach the Parquet scan.
"""

from pyspark.sql import DataFrame, SparkSession

from weiscope.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of table `name` under `tables_dir`: a Parquet file or folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the ledger tables (`transactions`, `blocks`, `contracts`,
    `scams`, `export_lines`, `receipts`, `scam_reports`) from `<tables_dir>/<name>.parquet`."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; expected one of {sorted(TABLES)}")
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))
