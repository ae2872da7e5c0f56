"""Laws that must hold between jobs, and the shape of the physical plans."""

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from compare import assert_same_rows
from weiscope.plans import activity, blocks, forks, rankings, scams
from weiscope.sources import write_result


def _tables(spark, d):
    return (spark.read.parquet(f"{d}/{n}.parquet") for n in ("transactions", "blocks", "contracts", "scams"))


def test_status_totals_roll_up_to_categories(spark, odd):
    tx, _, _, sc = _tables(spark, odd)
    rolled = scams.scam_totals_by_status(tx, sc).groupBy("category").agg(
        F.sum("total_gas").alias("g"), F.sum("total_value").alias("v")
    )
    assert_same_rows(rolled.collect(), scams.scam_totals_by_category(tx, sc).collect())


def test_monthly_scam_value_sums_to_category_totals(spark, sf001):
    tx, _, _, sc = _tables(spark, sf001)
    timed = tx.where("block_timestamp is not null")
    monthly = scams.scam_monthly_value(timed, sc).groupBy("category").agg(F.sum("total_value").alias("v"))
    totals = scams.scam_totals_by_category(timed, sc).select("category", "total_value")
    assert_same_rows(monthly.collect(), totals.collect())


def test_rankings_agree_when_contracts_are_unique_and_paid(spark, sf001):
    tx, _, co, _ = _tables(spark, sf001)
    paid = co.select("address").distinct().join(
        tx.where("value is not null").select(F.col("to_address").alias("address")).distinct(), "address"
    )
    assert_same_rows(
        rankings.top_contracts(tx, paid, k=25).collect(), rankings.top_contracts_joined(tx, paid, k=25).collect()
    )


def test_creations_sum_to_distinct_addresses(spark, odd):
    _, _, co, _ = _tables(spark, odd)
    total = rankings.monthly_contract_creations(co).agg(F.sum("new_contracts")).first()[0]
    assert total == co.select("address").distinct().count()


def test_results_do_not_depend_on_partitioning(spark, odd):
    tx, bl, co, _ = _tables(spark, odd)
    before = [
        activity.monthly_active_addresses(tx).collect(),
        blocks.block_interval_stats(bl, heights_per_range=1000).collect(),
        rankings.top_contracts_by_month(tx, co).collect(),
    ]
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        after = [
            activity.monthly_active_addresses(tx.repartition(13)).collect(),
            blocks.block_interval_stats(bl.repartition(5), heights_per_range=1000).collect(),
            rankings.top_contracts_by_month(tx.repartition(7), co).collect(),
        ]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for a, b in zip(before, after):
        assert_same_rows(a, b)


def test_block_intervals_do_not_depend_on_range_size(spark, odd):
    _, bl, _, _ = _tables(spark, odd)
    assert_same_rows(
        blocks.block_interval_stats(bl, heights_per_range=50).collect(),
        blocks.block_interval_stats(bl, heights_per_range=10**9).collect(),
    )


def test_wide_totals_survive_every_output_format(spark):
    # A made-up 26-digit total, larger than any 64-bit integer.
    df = spark.createDataFrame(
        [("0xa", Decimal("84155100809965865822726776"))], "address string, total_value decimal(38,0)"
    )
    for fmt in ("parquet", "csv", "json"):
        path = os.path.join(tempfile.mkdtemp(prefix=f"out-{fmt}-"), "result")
        write_result(df, path, fmt=fmt)
        reader = spark.read.schema(df.schema).format(fmt)
        if fmt == "csv":
            reader = reader.option("header", "true")
        assert reader.load(path).collect() == df.collect()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_bound_top_k(spark, sf001):
    tx, bl, co, sc = _tables(spark, sf001)
    for df in (
        rankings.top_contracts(tx, co),
        blocks.top_miners(bl),
        scams.scam_totals_by_status(tx, sc),
        activity.monthly_gas_price_quantiles(tx),
    ):
        assert "Python" not in _plan(df)
    assert "TakeOrderedAndProject" in _plan(rankings.top_contracts(tx, co))


def test_scam_list_is_broadcast_and_fork_windows_reach_the_scan(spark, sf001):
    tx, _, _, sc = _tables(spark, sf001)
    assert "BroadcastExchange" in _plan(scams.scam_totals_by_status(tx, sc))
    plan = _plan(forks.fork_daily_gas_price(tx))
    assert "PushedFilters: [IsNotNull(gas_price), Or(And(GreaterThan(block_timestamp,1476144000)" in plan


def _raw_shuffles(df) -> list[str]:
    """Children of hash shuffles that are not aggregations: raw rows moved by key."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    raw = []
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning(" in line:
            child = lines[i + 1].strip().lstrip(":+- ").strip()
            if not child.startswith(("HashAggregate", "ObjectHashAggregate", "SortAggregate")):
                raw.append(child)
    return raw


def test_no_raw_rows_are_shuffled_by_key(spark, sf001):
    """With broadcasts off, as for tables too large to broadcast, every hash
    shuffle of these jobs carries partial aggregates, so a hot recipient, sender,
    block or group of copies collapses inside each task first."""
    tx, bl, co, sc = _tables(spark, sf001)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        chosen = rankings.top_contracts(tx, co, 3).select("address")
        plans = {
            "top_contracts": rankings.top_contracts(tx, co),
            "top_contracts_joined": rankings.top_contracts_joined(tx, co),
            "top_contracts_by_tx_count": rankings.top_contracts_by_tx_count(tx, co),
            "unpaid_contracts": rankings.unpaid_contracts(tx, co),
            "recipient_value_totals": rankings.recipient_value_totals(tx),
            "top_senders": rankings.top_senders(tx),
            "contract_value_retention": rankings.contract_value_retention(tx, co),
            "token_contract_monthly_activity": rankings.token_contract_monthly_activity(tx, co, broadcast_rows=0),
            "scam_sender_counts": scams.scam_sender_counts(tx, sc, broadcast_rows=0),
            "address_activity_span": activity.address_activity_span(tx),
            "monthly_new_addresses": activity.monthly_new_addresses(tx),
            "dormant_address_revival": activity.dormant_address_revival(tx),
            "block_tx_count_reconciliation": blocks.block_tx_count_reconciliation(bl, tx),
            "orphan_transactions": blocks.orphan_transactions(tx, bl),
            "monthly_contract_block_stats": blocks.monthly_contract_block_stats(bl, co),
            "contract_monthly_difficulty": blocks.contract_monthly_difficulty(tx, bl, chosen),
            "contract_registry": rankings.contract_registry(co),
            "monthly_contract_creations": rankings.monthly_contract_creations(co),
            "top_contracts_by_unique_senders": rankings.top_contracts_by_unique_senders(tx, co),
            "miner_fee_ceiling": blocks.miner_fee_ceiling(bl, tx),
            "gas_price_by_block_fullness": blocks.gas_price_by_block_fullness(bl, tx),
            "scam_victim_category_counts": scams.scam_victim_category_counts(tx, sc, broadcast_rows=0),
            "monthly_contract_traffic_share": rankings.monthly_contract_traffic_share(tx, co),
            "monthly_scam_value_share": scams.monthly_scam_value_share(tx, sc, broadcast_rows=0),
        }
        for name, df in plans.items():
            assert _raw_shuffles(df) == [], name
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
