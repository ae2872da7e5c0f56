"""On a cluster without a results folder of its own, jobs write their tables to the SQL warehouse."""

import pytest

from weiscope.plans import jobs
from weiscope.schemas import TABLES
from weiscope.sources.writers import RESULTS_DIR_CONF

JOBS = [
    "address_balances",
    "address_statements",
    "block_tx_count_reconciliation",
    "contract_monthly_difficulty",
    "blocks_upsert",
    "dedup_transactions",
    "fork_daily_gas_price",
    "ingest_block_lines",
    "contract_registry",
    "ingest_contract_lines",
    "ingest_scam_lines",
    "ingest_transaction_lines",
    "monthly_average_gas_price",
    "ledger_reports",
    "monthly_average_value",
    "monthly_overview",
    "monthly_contract_block_stats",
    "monthly_transaction_count",
    "monthly_report_refresh",
    "orphan_transactions",
    "recipient_value_totals",
    "scam_totals_by_status",
]


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_job_writes_to_the_warehouse(spark, empty_tables, monkeypatch, name):
    root = spark.conf.get(RESULTS_DIR_CONF)
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    spark.conf.unset(RESULTS_DIR_CONF)
    try:
        assert getattr(jobs, name)(spark, empty_tables).count() == 0
    finally:
        spark.conf.set(RESULTS_DIR_CONF, root)
