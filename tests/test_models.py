"""Model jobs, judged on held-out data."""

import datetime as dt
import math
import os

from weiscope.plans import jobs, models


def test_classifier_scores_every_address_and_ranks_held_out_scams(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    scored = jobs.scam_address_classifier(spark, tables)
    rows = scored.select("address", "is_scam", "score", "split").collect()
    addresses = [r.address for r in rows]
    assert len(addresses) == len(set(addresses))
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    assert {r.split for r in rows} == {"train", "test"}
    assert models.held_out_auc(scored) > 0.65


def test_forecast_covers_the_days_after_the_data(spark, sf001):
    tx = spark.read.parquet(f"{sf001}/transactions.parquet")
    last = tx.where("gas_price > 0 and block_timestamp is not null").selectExpr(
        "max(date_from_unix_date(cast(floor(block_timestamp / 86400) as int)))"
    ).first()[0]
    got = jobs.gas_price_forecast(spark, sf001).orderBy("day").collect()
    assert [r.day for r in got] == [last + dt.timedelta(days=i) for i in range(1, 31)]
    assert all(math.isfinite(r.forecast) and r.forecast > 0 for r in got)


def test_forecast_backtest_error(spark, data_root):
    tx = spark.read.parquet(os.path.join(data_root, "sf0.1", "transactions.parquet"))
    rows = models.backtest_gas_price_forecast(tx).collect()
    assert len(rows) == 30
    mape = sum(abs(r.forecast - r.actual) / r.actual for r in rows) / len(rows)
    assert mape < 0.15
