import pytest

from compare import assert_same_rows
from conftest import duck
from weiscope.plans import activity, jobs

CASES = [
    ("monthly_transaction_count", activity.MONTHLY_TRANSACTION_COUNT_SQL),
    ("monthly_average_value", activity.MONTHLY_AVERAGE_VALUE_SQL),
    ("monthly_total_value", activity.MONTHLY_TOTAL_VALUE_SQL),
    ("monthly_average_gas_price", activity.MONTHLY_AVERAGE_GAS_PRICE_SQL),
    ("monthly_overview", activity.MONTHLY_OVERVIEW_SQL),
    ("daily_transaction_count", activity.DAILY_TRANSACTION_COUNT_SQL),
    ("daily_average_gas_price", activity.DAILY_AVERAGE_GAS_PRICE_SQL),
    ("monthly_gas_price_quantiles", activity.MONTHLY_GAS_PRICE_QUANTILES_SQL),
    ("monthly_active_addresses", activity.MONTHLY_ACTIVE_ADDRESSES_SQL),
    ("address_activity_span", activity.ADDRESS_ACTIVITY_SPAN_SQL),
    ("monthly_new_addresses", activity.MONTHLY_NEW_ADDRESSES_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, request, tables, name, sql):
    tables_dir = request.getfixturevalue(tables)
    got = getattr(jobs, name)(spark, tables_dir)
    expected = duck(tables_dir).execute(sql).fetchall()
    assert_same_rows(got.collect(), expected)


def test_monthly_counts_sum_to_timed_rows(spark, sf001):
    tx = spark.read.parquet(f"{sf001}/transactions.parquet")
    total = activity.monthly_transaction_count(tx).groupBy().sum("tx_count").first()[0]
    assert total == tx.where("block_timestamp is not null").count()


def test_overview_matches_single_jobs(spark, odd):
    tx = spark.read.parquet(f"{odd}/transactions.parquet")
    over = {r.month: r for r in activity.monthly_overview(tx).collect()}
    for r in activity.monthly_transaction_count(tx).collect():
        assert over[r.month].tx_count == r.tx_count
    for r in activity.monthly_average_value(tx).collect():
        assert over[r.month].avg_value == pytest.approx(r.avg_value, rel=1e-12)
    for r in activity.monthly_average_gas_price(tx).collect():
        assert over[r.month].avg_gas_price == pytest.approx(r.avg_gas_price, rel=1e-12)
