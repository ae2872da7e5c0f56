"""Streaming jobs: final results equal the batch results, and stopping and
restarting (with new files arriving in between) loses and duplicates nothing."""

import datetime as dt
from decimal import Decimal
import os
import tempfile

import pytest

from compare import assert_same_rows
from conftest import duck
from weiscope import streaming
from weiscope.plans import activity, jobs, rankings
from weiscope.sources import export_lines
from weiscope.streaming.jobs import STREAM_SCAM_TRANSFERS_SQL


@pytest.mark.parametrize(
    "name,sql",
    [
        ("stream_monthly_transaction_count", activity.MONTHLY_TRANSACTION_COUNT_SQL),
        ("stream_recipient_totals", rankings.RECIPIENT_VALUE_TOTALS_SQL),
        ("stream_scam_transfers", STREAM_SCAM_TRANSFERS_SQL),
        ("stream_line_ingest", export_lines.INGEST_TRANSACTION_LINES_SQL),
    ],
)
def test_final_result_matches_duckdb(spark, odd, name, sql):
    got = getattr(jobs, name)(spark, odd)
    assert_same_rows(got.collect(), duck(odd).execute(sql).fetchall())


@pytest.fixture(scope="module")
def split_source(spark, sf001):
    """The sf0.01 transactions cut into six files, to be fed in two waves."""
    staged = os.path.join(tempfile.mkdtemp(prefix="stream-staged-"), "tx")
    spark.read.parquet(f"{sf001}/transactions.parquet").repartition(6).write.parquet(staged)
    return staged, sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))


def _feed(staged: str, files: list[str], inbox: str) -> None:
    for f in files:
        os.link(os.path.join(staged, f), os.path.join(inbox, f))


def test_monthly_counts_survive_restarts(spark, sf001, split_source):
    staged, files = split_source
    inbox, out, ck = (tempfile.mkdtemp(prefix=p) for p in ("inbox-", "out-", "ck-"))
    _feed(staged, files[:3], inbox)
    q = streaming.start_monthly_transaction_count(spark, inbox, out, ck, max_files_per_trigger=1)
    q.awaitTermination()
    # Restart with nothing new: nothing may change.
    before = streaming.read_monthly_transaction_count(spark, out).collect()
    streaming.start_monthly_transaction_count(spark, inbox, out, ck, max_files_per_trigger=1).awaitTermination()
    assert_same_rows(streaming.read_monthly_transaction_count(spark, out).collect(), before)
    _feed(staged, files[3:], inbox)
    streaming.start_monthly_transaction_count(spark, inbox, out, ck, max_files_per_trigger=2).awaitTermination()
    expected = duck(sf001).execute(activity.MONTHLY_TRANSACTION_COUNT_SQL).fetchall()
    assert_same_rows(streaming.read_monthly_transaction_count(spark, out).collect(), expected)


def test_recipient_totals_survive_restarts(spark, sf001, split_source):
    staged, files = split_source
    inbox, out, ck = (tempfile.mkdtemp(prefix=p) for p in ("inbox-", "out-", "ck-"))
    _feed(staged, files[:2], inbox)
    streaming.start_recipient_totals(spark, inbox, out, ck, max_files_per_trigger=1).awaitTermination()
    _feed(staged, files[2:], inbox)
    streaming.start_recipient_totals(spark, inbox, out, ck, max_files_per_trigger=1).awaitTermination()
    expected = duck(sf001).execute(rankings.RECIPIENT_VALUE_TOTALS_SQL).fetchall()
    assert_same_rows(streaming.read_recipient_totals(spark, out).collect(), expected)


def test_scam_alerts_written_once_across_restarts(spark, sf001, split_source):
    staged, files = split_source
    inbox, out, ck = (tempfile.mkdtemp(prefix=p) for p in ("inbox-", "out-", "ck-"))
    scams = spark.read.parquet(f"{sf001}/scams.parquet")
    _feed(staged, files[:4], inbox)
    streaming.start_scam_transfers(spark, inbox, scams, out, ck, max_files_per_trigger=1).awaitTermination()
    streaming.start_scam_transfers(spark, inbox, scams, out, ck, max_files_per_trigger=1).awaitTermination()
    _feed(staged, files[4:], inbox)
    streaming.start_scam_transfers(spark, inbox, scams, out, ck, max_files_per_trigger=1).awaitTermination()
    expected = duck(sf001).execute(STREAM_SCAM_TRANSFERS_SQL).fetchall()
    assert_same_rows(streaming.read_scam_transfers(spark, out).collect(), expected)


def test_replayed_batch_is_written_once(spark, sf001):
    """A micro-batch that fails after writing part of its output is replayed
    from the checkpoint and replaces that partial output."""
    from weiscope.streaming.io import read_batches, write_batch_partition

    out = os.path.join(tempfile.mkdtemp(prefix="replay-"), "t")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    write_batch_partition(rows, out, 0)
    write_batch_partition(rows.limit(1), out, 1)  # partial attempt of batch 1
    write_batch_partition(rows, out, 1)  # the replay
    got = sorted(tuple(r) for r in read_batches(spark, out, rows.schema).collect())
    assert got == [("a", 1, 0), ("a", 1, 1), ("b", 2, 0), ("b", 2, 1)]


def test_watermark_closes_days_and_drops_late_rows(spark):
    # Made-up transfers: three waves of files; the last holds a row for a day already closed.
    schema = "block_number bigint, from_address string, to_address string, value decimal(38,0), gas bigint, gas_price bigint, block_timestamp bigint"

    def day(d, h=12):
        return int(dt.datetime(2018, 1, d, h, tzinfo=dt.timezone.utc).timestamp())

    one = Decimal(1)
    waves = [
        [(1, "a", "b", one, 1, 10, day(1)), (1, "a", "b", one, 1, 21, day(1, 23)), (2, "a", "b", one, 1, 40, day(2))],
        [(3, "a", "b", one, 1, 7, day(5))],
        [(4, "a", "b", one, 1, 1000, day(1)), (5, "a", "b", one, 1, 9, day(6))],
    ]
    inbox, out, ck = (tempfile.mkdtemp(prefix=p) for p in ("inbox-", "out-", "ck-"))
    for i, wave in enumerate(waves):
        spark.createDataFrame(wave, schema).coalesce(1).write.parquet(os.path.join(inbox, f"wave{i}"))
        # Each wave is its own folder; stream them in order by moving files into the inbox root.
        part = next(f for f in os.listdir(os.path.join(inbox, f"wave{i}")) if f.endswith(".parquet"))
        os.link(os.path.join(inbox, f"wave{i}", part), os.path.join(inbox, f"w{i}.parquet"))
        streaming.start_daily_gas_price_watermark(spark, inbox, out, ck, file_glob="w*.parquet").awaitTermination()
    got = sorted((r.day.isoformat(), r.avg_gas_price, r.tx_count) for r in streaming.read_daily_gas_price_watermark(spark, out).collect())
    # Day 1 closed before the late row arrived, so its mean stays floor(31 / 2).
    assert ("2018-01-01", 15, 2) in got
    assert ("2018-01-02", 40, 1) in got
    assert all(d < "2018-01-05" for d, _, _ in got)


def test_stream_jobs_read_tables_stored_as_folders(spark, sf001):
    """A tables folder whose transactions table is a directory of part files."""
    folder = os.path.join(tempfile.mkdtemp(prefix="folder-tables-"), "tables")
    for name in ("transactions", "scams", "export_lines"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    got = jobs.stream_monthly_transaction_count(spark, folder)
    assert_same_rows(got.collect(), duck(sf001).execute(activity.MONTHLY_TRANSACTION_COUNT_SQL).fetchall())
    lines = jobs.stream_line_ingest(spark, folder)
    assert_same_rows(lines.collect(), duck(sf001).execute(export_lines.INGEST_TRANSACTION_LINES_SQL).fetchall())


def test_compacted_totals_continue_after_restart(spark, sf001, split_source):
    from weiscope.streaming.io import compact_batches, read_batches
    from weiscope.streaming.jobs import RECIPIENT_TOTALS_SCHEMA

    staged, files = split_source
    inbox, out, ck = (tempfile.mkdtemp(prefix=p) for p in ("inbox-", "out-", "ck-"))
    compacted = os.path.join(tempfile.mkdtemp(prefix="compacted-"), "totals")
    _feed(staged, files[:3], inbox)
    streaming.start_recipient_totals(spark, inbox, out, ck, max_files_per_trigger=1).awaitTermination()
    compact_batches(spark, out, compacted, RECIPIENT_TOTALS_SCHEMA, ["to_address"])
    assert read_batches(spark, compacted, RECIPIENT_TOTALS_SCHEMA).select("_batch").distinct().count() == 1
    _feed(staged, files[3:], inbox)
    streaming.start_recipient_totals(spark, inbox, compacted, ck, max_files_per_trigger=1).awaitTermination()
    expected = duck(sf001).execute(rankings.RECIPIENT_VALUE_TOTALS_SQL).fetchall()
    assert_same_rows(streaming.read_recipient_totals(spark, compacted).collect(), expected)


def test_compacted_totals_survive_a_repeated_batch(spark, tmp_path):
    from weiscope.streaming.io import compact_batches, read_latest, write_batch_partition
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    batches = [[("a", 1), ("b", 2)], [("c", 3)]]
    for number, rows in enumerate(batches):
        write_batch_partition(spark.createDataFrame(rows, schema), old, number)
    compact_batches(spark, old, new, schema, ["k"])
    write_batch_partition(spark.createDataFrame(batches[1], schema), new, 1)  # the stream repeats its last batch
    assert {tuple(r) for r in read_latest(spark, new, schema, ["k"]).collect()} == {("a", 1), ("b", 2), ("c", 3)}
