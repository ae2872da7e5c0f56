"""Raw export lines: typed ingest, quarantine, routing and the ranking over lines."""

import csv
import io

import pytest

from compare import assert_same_rows
from conftest import duck
from weiscope.plans import jobs
from weiscope.sources import export_lines as el

CASES = [
    ("ingest_transaction_lines", el.INGEST_TRANSACTION_LINES_SQL),
    ("ingest_block_lines", el.INGEST_BLOCK_LINES_SQL),
    ("ingest_contract_lines", el.INGEST_CONTRACT_LINES_SQL),
    ("line_rejects", el.LINE_REJECTS_SQL),
    ("ingest_quality_report", el.INGEST_QUALITY_REPORT_SQL),
    ("route_mixed_lines", el.ROUTE_MIXED_LINES_SQL),
    ("top_contracts_from_lines", el.TOP_CONTRACTS_FROM_LINES_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, request, tables, name, sql):
    tables_dir = request.getfixturevalue(tables)
    got = getattr(jobs, name)(spark, tables_dir)
    expected = duck(tables_dir).execute(sql).fetchall()
    assert len(expected) > 0
    assert_same_rows(got.collect(), expected)


def test_quality_report_law(spark, sf001):
    for r in jobs.ingest_quality_report(spark, sf001).collect():
        assert r.lines == r.accepted + r.headers + r.bad_field_count


def _python_scam_rows(lines):
    """Brute-force reading of the scam list with Python's csv module."""
    out = []
    for path, line_no, line in lines:
        text = line[:-1] if line.endswith("\r") else line
        if text == "":
            continue
        fields = next(csv.reader(io.StringIO(text)))
        if len(fields) < 3:
            continue
        vals = [f if f != "" else None for f in (fields + [None])[:4]]
        out.append((path, line_no, *vals))
    return out


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_scam_lines_match_python_csv(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    raw = duck(tables_dir).execute(
        "SELECT path, line_no, line FROM export_lines WHERE starts_with(path, 'landing/scams/')"
    ).fetchall()
    got = jobs.ingest_scam_lines(spark, tables_dir).collect()
    assert len(got) > 0
    assert_same_rows(got, _python_scam_rows(raw))


def test_scam_line_edge_cases(spark):
    # Made-up scam-list lines covering quoting, padding and short lines.
    rows = [
        ("landing/scams/a.csv", 1, '"0xabc","Phishing","Active","Wallet, hardware"'),
        ("landing/scams/a.csv", 2, "0xdef ,Scamming,,"),
        ("landing/scams/a.csv", 3, "0x1,Fake ICO"),
        ("landing/scams/a.csv", 4, ""),
        ("landing/scams/a.csv", 5, '0x2,Phishing,Offline,"a ""quoted"" word"\r'),
        ("landing/other/b.csv", 1, "0x3,Phishing,Offline"),
    ]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    got = sorted(tuple(r) for r in el.parse_scam_lines(lines).collect())
    assert got == [
        ("landing/scams/a.csv", 1, "0xabc", "Phishing", "Active", "Wallet, hardware"),
        ("landing/scams/a.csv", 2, "0xdef ", "Scamming", None, None),
        ("landing/scams/a.csv", 5, "0x2", "Phishing", "Offline", 'a "quoted" word'),
    ]


def test_number_fields_are_strict(spark):
    # Made-up malformed transaction lines.
    rows = [
        (1, "7, 0xa,0xb, 12 ,+5,-3,1500000000"),
        (2, "7,0xa,0xb,1.5e3,NaN,0x1f,１２"),
        (3, "7,0xa,0xb,123456789012345678901234567890123456789,99999999999999999999,,1"),
        (4, "\ufeffblock_number,from_address,to_address,value,gas,gas_price,block_timestamp"),
        (5, "7,0xa,0xb,1,2,3,4,extra"),
    ]
    lines = spark.createDataFrame(
        [("landing/transactions/t.csv", n, line) for n, line in rows], "path string, line_no bigint, line string"
    )
    accepted, rejected = el.ingest_lines(lines, "transactions")
    got = {r.line_no: r for r in accepted.collect()}
    assert sorted(got) == [1, 2, 3]
    assert (got[1].from_address, got[1].value, got[1].gas, got[1].gas_price) == (" 0xa", 12, 5, -3)
    assert (got[2].value, got[2].gas, got[2].gas_price, got[2].block_timestamp) == (None, None, None, None)
    assert (got[3].value, got[3].gas, got[3].gas_price, got[3].block_timestamp) == (None, None, None, 1)
    assert sorted((r.line_no, r.reason) for r in rejected.collect()) == [(4, "header"), (5, "field_count")]


def test_one_pass_ingest_writes_both_tables(spark, odd):
    import os
    import tempfile

    lines = spark.read.parquet(f"{odd}/export_lines.parquet")
    path = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "blocks")
    typed, quarantined = el.write_ingested(lines, "blocks", path)
    accepted, rejected = el.ingest_lines(lines, "blocks")
    assert_same_rows(typed.collect(), accepted.collect())
    assert_same_rows(quarantined.collect(), rejected.collect())
    assert {"outcome=accepted", "outcome=quarantine"} <= set(os.listdir(path))
