"""Month-partitioned rewrite, deduplication, block merge and the landing reader."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import duck
from weiscope.plans import jobs, maintenance
from weiscope.sources.landing import read_landing_lines


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize(
    "name,sql",
    [
        ("transactions_by_month_table", maintenance.TRANSACTIONS_BY_MONTH_TABLE_SQL),
        ("dedup_transactions", maintenance.DEDUP_TRANSACTIONS_SQL),
        ("blocks_upsert", maintenance.BLOCKS_UPSERT_SQL),
    ],
)
def test_matches_duckdb(spark, request, tables, name, sql):
    tables_dir = request.getfixturevalue(tables)
    got = getattr(jobs, name)(spark, tables_dir)
    expected = duck(tables_dir).execute(sql).fetchall()
    assert_same_rows(got.collect(), expected)


def test_month_table_prunes_partitions(spark, sf001):
    table = jobs.transactions_by_month_table(spark, sf001)
    plan = table.where("month = '2017-10'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "2017-10" in plan


def test_dedup_is_idempotent(spark, odd):
    tx = spark.read.parquet(f"{odd}/transactions.parquet")
    once = maintenance.dedup_transactions(tx)
    assert once.count() == maintenance.dedup_transactions(once).count()
    assert once.count() < tx.count()


def test_merge_twice_changes_nothing(spark, sf001):
    from weiscope.sources import export_lines as el

    path = os.path.join(tempfile.mkdtemp(prefix="blocks-"), "table")
    maintenance.create_blocks_table(spark.read.parquet(f"{sf001}/blocks.parquet"), path)
    classified = el.classify_lines(spark.read.parquet(f"{sf001}/export_lines.parquet"), "blocks")
    updates = classified.where("_status = 'accepted'").select("path", "line_no", "landed_at", *el.typed_columns("blocks"))
    maintenance.merge_blocks_into_table(spark, path, updates)
    first = maintenance.read_blocks_table(spark, path).collect()
    maintenance.merge_blocks_into_table(spark, path, updates)
    second = maintenance.read_blocks_table(spark, path).collect()
    assert_same_rows(first, second)
    heights = [r.block_number for r in second]
    assert len(heights) == len(set(heights))


def test_landing_reader_numbers_lines(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    rows = duck(source).execute("SELECT path, line_no, line FROM export_lines ORDER BY path, line_no").fetchall()
    root = os.path.join(tempfile.mkdtemp(prefix="landing-"), "landing")
    files: dict[str, list] = {}
    for path, line_no, line in rows:
        files.setdefault(path, []).append((line_no, line))
    for path, numbered in files.items():
        target = os.path.join(os.path.dirname(root), path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        # Lines are written in line-number order; each file's numbering starts at 1 without gaps.
        assert [n for n, _ in numbered] == list(range(1, len(numbered) + 1))
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for _, line in numbered))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_landing_lines(spark, root).select("path", "line_no", "line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    # Spark's text reader drops a byte-order mark at the start of a file.
    assert_same_rows(got, [(p, n, line.removeprefix("\ufeff") if n == 1 else line) for p, n, line in rows])


def test_read_export_from_text_files(spark, data_root):
    from compare import assert_same_rows as same
    from weiscope.sources import export_lines as el
    from weiscope.sources.landing import load_export

    source = os.path.join(data_root, "sf0.001")
    rows = duck(source).execute(
        "SELECT path, line_no, line FROM export_lines WHERE starts_with(path, 'landing/blocks/') ORDER BY path, line_no"
    ).fetchall()
    root = os.path.join(tempfile.mkdtemp(prefix="landing-"), "landing")
    by_file: dict[str, list] = {}
    for path, _, line in rows:
        by_file.setdefault(path, []).append(line)
    for path, lines in by_file.items():
        target = os.path.join(os.path.dirname(root), path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))
    # Paths are those of the files; below the landing folder they are the same.
    accepted, rejected = (
        part.withColumn("path", F.regexp_extract("path", "landing/blocks/.*", 0)) for part in load_export(spark, f"{root}/blocks", "blocks")
    )
    lines = spark.read.parquet(f"{source}/export_lines.parquet")
    expected_accepted, expected_rejected = el.ingest_lines(lines, "blocks")
    same(accepted.collect(), expected_accepted.collect())
    # The text reader drops a leading byte-order mark, so compare reasons only.
    same(rejected.select("path", "line_no", "reason").collect(), expected_rejected.select("path", "line_no", "reason").collect())
