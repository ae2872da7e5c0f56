"""Ranked and sorted reports come back, and are stored, in their promised order."""

import glob

from pyspark.sql import functions as F

from weiscope.functions.numbers import parse_long, parse_wei
from weiscope.plans import jobs
from weiscope.sources.landing import load_export
from weiscope.sources.writers import RESULTS_DIR_CONF


def test_contract_rankings_start_with_the_largest(spark, sf001):
    for job in (jobs.top_contracts, jobs.top_contracts_from_lines):
        rows = [(-r.total_value, r.address) for r in job(spark, sf001).collect()]
        assert rows == sorted(rows)


def test_monthly_contract_block_stats_is_stored_by_month(spark, sf001):
    jobs.monthly_contract_block_stats(spark, sf001)
    root = spark.conf.get(RESULTS_DIR_CONF)
    run = max(glob.glob(f"{root}/monthly_contract_block_stats/run-*"))
    files = sorted(glob.glob(f"{run}/part-*.parquet"))
    months = [r.month for f in files for r in spark.read.parquet(f).collect()]
    assert months and months == sorted(months)


def test_numbers_refuse_a_trailing_line_end(spark):
    texts = spark.createDataFrame([("12\r",), ("12\n",), ("12",)], "text string")
    rows = texts.select(parse_long("text"), parse_wei("text"), parse_wei("text", 5)).collect()
    assert [tuple(r) for r in rows] == [(None, None, None), (None, None, None), (12, 12, 12)]


def test_export_of_every_kind_loads_from_any_folder(spark, tmp_path):
    made_up = {
        "transactions": "1,0xa,0xb,5,21000,7,1500000000",
        "blocks": "1,0xh,0xm,10,500,8000000,21000,1500000000,1",
        "contracts": "0xb,true,false,1,1500000000",
        "scams": '0xb,Phishing,Offline,"a,b"',
    }
    for kind, line in made_up.items():
        (tmp_path / "exports" / kind).mkdir(parents=True)
        (tmp_path / "exports" / kind / "part.csv").write_text(line + "\nbroken\n")
        accepted, refused = load_export(spark, str(tmp_path / "exports" / kind), kind)
        assert (accepted.count(), refused.count()) == (1, 1), kind


def test_rows_of_a_busy_key_are_dealt_to_several_tasks(spark):
    from weiscope.operators.joins import join_spread

    many = spark.range(4000).select(F.lit("hub").alias("x"), F.col("id").alias("y"))
    one = spark.createDataFrame([("hub", 1)], "x string, m int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = join_spread(many, one, "x", "y")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(sizes) == 4000 and max(sizes) < 2500
