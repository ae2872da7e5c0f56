"""Every job with reference SQL matches DuckDB on the regular and the dirty tables."""

import pytest

from compare import assert_same_rows
from conftest import duck
from weiscope.plans import  gas, rankings, scams


SHUFFLE_PATH = [
    ("scam_totals_by_status", scams.scam_totals_by_status, scams.SCAM_TOTALS_BY_STATUS_SQL),
    ("scam_totals_by_category", scams.scam_totals_by_category, scams.SCAM_TOTALS_BY_CATEGORY_SQL),
    ("scam_monthly_value", scams.scam_monthly_value, scams.SCAM_MONTHLY_VALUE_SQL),
    ("scam_top_addresses", scams.scam_top_addresses, scams.SCAM_TOP_ADDRESSES_SQL),
    ("scam_sender_counts", scams.scam_sender_counts, scams.SCAM_SENDER_COUNTS_SQL),
]


@pytest.mark.parametrize("name,plan,sql", SHUFFLE_PATH, ids=[c[0] for c in SHUFFLE_PATH])
def test_scam_jobs_without_broadcast(spark, odd, name, plan, sql):
    """The same results when the scam list is treated as too large to broadcast."""
    tx = spark.read.parquet(f"{odd}/transactions.parquet")
    listed = spark.read.parquet(f"{odd}/scams.parquet")
    got = plan(tx, listed, broadcast_rows=0)
    assert_same_rows(got.collect(), duck(odd).execute(sql).fetchall())


def test_token_activity_without_broadcast(spark, odd):
    tx = spark.read.parquet(f"{odd}/transactions.parquet")
    contracts = spark.read.parquet(f"{odd}/contracts.parquet")
    got = rankings.token_contract_monthly_activity(tx, contracts, broadcast_rows=0)
    expected = duck(odd).execute(rankings.TOKEN_CONTRACT_MONTHLY_ACTIVITY_SQL).fetchall()
    assert_same_rows(got.collect(), expected)
