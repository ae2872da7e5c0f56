"""Shared fixtures: one local Spark session for the whole test run.

The session time zone is deliberately not UTC, to show that calendar keys do not
depend on it.  Results and checkpoints go to fresh temporary folders.
"""

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from weiscope.sources.writers import RESULTS_DIR_CONF

LEDGER_TABLES = ("transactions", "blocks", "contracts", "scams", "export_lines", "receipts", "scam_reports")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="weiscope-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("weiscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config(RESULTS_DIR_CONF, os.path.join(scratch, "results"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the ledger tables of `tables_dir` as views."""
    con = duckdb.connect()
    for name in LEDGER_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con
