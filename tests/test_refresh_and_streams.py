"""Reports and streams that are brought up to date piece by piece end where a full run would."""

import itertools
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import duck
from weiscope import streaming
from weiscope.plans import jobs, nightly, refresh
from weiscope.sources import export_lines, read_table
from weiscope.sources.landing import export_summary, load_export, read_lines
from weiscope.streaming.jobs import STREAM_TRANSACTIONS_WITH_MINER_SQL


def test_files_count_once_in_any_order(spark, odd, tmp_path):
    lines = read_table(spark, odd, "export_lines")
    rows = export_lines.ingest_lines(lines, "transactions")[0].withColumnRenamed("path", "file")
    files = [r.file for r in rows.select("file").distinct().orderBy("file").collect()]
    half = [rows.where(F.col("file").isin(files[i::2])) for i in (0, 1)]
    expected = duck(odd).execute(refresh.MONTHLY_REPORT_REFRESH_SQL).fetchall()
    for number, order in enumerate(([0, 1, 0], [1, 0, 0, 1])):
        path = str(tmp_path / f"sums-{number}")
        refresh.create_monthly_overview(read_table(spark, odd, "transactions"), path)
        for part in order:
            refresh.apply_files(half[part], path)
        assert_same_rows(refresh.read_monthly_overview(spark, path).collect(), expected)


def test_refresh_rewrites_only_the_months_of_a_file(spark, tmp_path):
    def made_up(*times):
        return spark.createDataFrame([(t, Decimal(5), 7, "f") for t in times], "block_timestamp long, value decimal(38,0), gas_price long, file string")

    path, january, march, april = tmp_path / "sums", 1_546_300_800, 1_551_398_400, 1_554_076_800
    refresh.create_monthly_overview(made_up(january, march), str(path))
    before = {f: f.stat().st_mtime_ns for f in path.glob("month=2019-01/*.parquet")}
    refresh.apply_files(made_up(march, april, april), str(path))
    refresh.apply_files(made_up(march), str(path))  # a corrected delivery of the same file
    assert before == {f: f.stat().st_mtime_ns for f in path.glob("month=2019-01/*.parquet")}
    got = {r.month: (r.tx_count, r.new_rows) for r in refresh.read_monthly_overview(spark, str(path)).collect()}
    assert got == {"2019-01": (1, 0), "2019-03": (2, 1)}


@pytest.mark.parametrize("blocks_first", [True, False])
def test_transactions_meet_their_block_in_either_order(spark, odd, tmp_path, blocks_first):
    folders = {name: tmp_path / name for name in ("transactions", "blocks")}
    parts = {name: read_table(spark, odd, name).repartition(2).withColumn("part", F.spark_partition_id()).persist() for name in folders}

    def land(name, part):
        parts[name].where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(str(folders[name]))

    def run():
        streaming.start_transactions_with_miner(
            spark, str(folders["transactions"]), str(folders["blocks"]), str(tmp_path / "out"), str(tmp_path / "checkpoint"), max_files_per_trigger=1
        ).awaitTermination()

    for folder in folders.values():
        folder.mkdir()
    names = sorted(folders, reverse=not blocks_first)
    for name, part in itertools.product(names, (0, 1)):
        land(name, part)
        run()  # stops after what has landed, and starts again with the next file
    run()
    expected = duck(odd).execute(STREAM_TRANSACTIONS_WITH_MINER_SQL).fetchall()
    assert_same_rows(streaming.read_transactions_with_miner(spark, str(tmp_path / "out")).collect(), expected)


def test_nightly_reports_equal_their_own_jobs_on_the_merged_tables(spark, odd, tmp_path):
    lines = read_table(spark, odd, "export_lines")
    new = {k: export_lines.ingest_lines(lines, k)[0] for k in ("transactions", "contracts")} | {"scams": export_lines.parse_scam_lines(lines)}
    for name, rows in new.items():
        nightly.with_new_rows(read_table(spark, odd, name), rows, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    jobs.blocks_upsert(spark, odd).write.parquet(str(tmp_path / "blocks.parquet"))
    found = jobs.ledger_reports(spark, odd)
    reports = {name: getattr(jobs, name)(spark, str(tmp_path)) for name in nightly.REPORTS}
    assert {r.report for r in found.select("report").distinct().collect()} == set(reports) and len(reports) == 11
    assert_same_rows(found.collect(), nightly.all_measures(reports).collect())


def test_any_line_end_and_path_of_an_export(spark, tmp_path):
    # Made-up lines of every kind; the files end their lines in three ways.
    good = {
        "transactions": "1,0xa,0xb,5,21000,7,1500000000",
        "blocks": "4,0xh,0xm,10,500,8000000,21000,1500000000,1",
        "contracts": "0xb,true,false,9,1500000000",
        "scams": '0xb,Phishing,Offline,"a,b"',
    }
    for kind, line in good.items():
        folder = tmp_path / "some where" / kind / "deep"
        folder.mkdir(parents=True)
        for number, end in enumerate(("\n", "\r", "\r\n")):
            (folder / f"{number}.csv").write_bytes(end.join([line, "broken", "", line]).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50")  # lines are cut by splits
    try:
        loaded = {k: load_export(spark, str(tmp_path / "some where" / k), k) for k in good}
        summary = export_summary({k: v[0] for k, v in loaded.items()}, {k: v[1] for k, v in loaded.items()}).collect()
        numbers = [r.line_no for r in read_lines(spark, str(tmp_path / "some where" / "blocks" / "deep" / "2.csv")).collect()]
        reasons = {k: sorted({r.reason for r in v[1].collect()}) for k, v in loaded.items()}
        bag = read_lines(spark, [str(tmp_path / "some where" / k) for k in ("blocks", "contracts")])
        typed = {k: v.count() for k, v in export_lines.typed_by_field_count(bag).items()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, summary), key=str) == [
        ("blocks", 12, 6, 1, 4), ("contracts", 12, 6, 1, 9), ("scams", 12, 6, 1, None), ("transactions", 12, 6, 1, 1),
    ]
    assert sorted(numbers) == [1, 2, 3, 4]
    assert reasons == {"transactions": ["field_count"], "blocks": ["field_count"], "contracts": ["field_count"], "scams": ["empty", "field_count"]}
    assert typed == {"transactions": 0, "blocks": 6, "contracts": 6}
