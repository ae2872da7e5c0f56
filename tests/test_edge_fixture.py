"""A hand-computed edge fixture: raw lines go through the typed ingest, then the
eleven core analyses must give the results worked out by hand.

All addresses and amounts are made up for the test and shortened.
"""

import datetime as dt
from decimal import Decimal

import pytest

from compare import assert_same_rows
from weiscope.operators.windows import Fork
from weiscope.plans import activity, blocks, forks, rankings, scams
from weiscope.sources import export_lines as el

TRANSACTION_LINES = [
    "block_number,c1,to_address,value,gas,gas_price,block_timestamp",
    "1,x,0xa,10000000000000000001,21000,10,1476748800",
    "2,x,0xb,5,21000,7,1506815999",
    "3,x,0xa,10000000000000000002,30000,20,1507505400",
    "4,x,0xb,0,40000,30,1507507200",
    "5,x,0xb,7,50000,3,1507507201",
    "5,x,0xb,8,60000,4,1507507201",
    "6,x,0xe,99000000000000000000,21000,9,1507593600",
    "6,x,,1,21000,2,1507593600",
    "7,x,0xc,20,21000,50,1508716800",
    "7,x,0xa,1.5,21000,1,1508716800",
    "6,x,0xa,3,21000,100,1507593600,extra",
    "broken,line",
]
BLOCK_LINES = [
    "1,x,0xm1,100,500,x,1000,1476748800,x",
    "2,x,0xm2,200,700,x,2000,1506815999,x",
    "3,x,0xm1,300,200,x,3000,1507505400,x",
    "4,x,0xm3,401,100,x,4001,1507507200,x",
    "5,x,0xm3,500,oops,x,5000,1507507201,x",
    "6,x,0xm4,600,50,x,6000,1507593600,x",
    "7,x,0xm4",
]
CONTRACT_LINES = ["0xa,x,x,1,x", "0xb,x,x,2,x", "0xb,x,x,3,x", "0xc,x,x,3,x", "0xd,x,x,4,x"]
SCAM_LINES = ["0xb,Phishing,Active", "0xb,Phishing,Offline", "0xe,Scamming,Active", "0xA,Fake ICO,Offline"]

E19 = 10**19


@pytest.fixture(scope="module")
def tables(spark):
    rows = []
    for kind, lines in (
        ("transactions", TRANSACTION_LINES),
        ("blocks", BLOCK_LINES),
        ("contracts", CONTRACT_LINES),
        ("scams", SCAM_LINES),
    ):
        rows += [(f"landing/{kind}/f.csv", i + 1, line) for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    tx = el.ingest_lines(lines, "transactions")[0].drop("path", "line_no")
    bl = el.ingest_lines(lines, "blocks")[0].drop("path", "line_no")
    co = el.ingest_lines(lines, "contracts")[0].drop("path", "line_no")
    sc = el.parse_scam_lines(lines).drop("path", "line_no")
    assert (tx.count(), bl.count(), co.count(), sc.count()) == (10, 6, 5, 4)
    return tx, bl, co, sc


def rows(df):
    return df.collect()


def test_monthly_counts_and_means(tables):
    tx = tables[0]
    assert_same_rows(rows(activity.monthly_transaction_count(tx)), [("2016-10", 1), ("2017-09", 1), ("2017-10", 8)])
    assert_same_rows(
        rows(activity.monthly_average_value(tx)),
        [("2016-10", 1e19), ("2017-09", 5.0), ("2017-10", 1.5571428571428571e19)],
    )
    assert_same_rows(
        rows(activity.monthly_average_gas_price(tx)), [("2016-10", 10.0), ("2017-09", 7.0), ("2017-10", 14.875)]
    )


def test_contract_rankings(tables):
    tx, _, co, _ = tables
    total_a = 2 * E19 + 3
    assert_same_rows(
        rows(rankings.top_contracts(tx, co)), [("0xa", total_a), ("0xb", 20), ("0xc", 20), ("0xd", 0)]
    )
    assert_same_rows(
        rows(rankings.top_contracts_joined(tx, co)), [("0xa", total_a), ("0xb", 20), ("0xb", 20), ("0xc", 20)]
    )
    ordered = [r.address for r in rankings.top_contracts(tx, co, k=3).collect()]
    assert ordered == ["0xa", "0xb", "0xc"]


def test_top_miners(tables):
    assert_same_rows(
        rows(blocks.top_miners(tables[1])), [("0xm1", 700), ("0xm2", 700), ("0xm3", 100), ("0xm4", 50)]
    )


def test_contract_block_statistics(tables):
    tx, bl, co, _ = tables
    assert_same_rows(
        rows(blocks.monthly_contract_block_stats(bl, co)),
        [("2016-10", 100, 1000), ("2017-09", 200, 2000), ("2017-10", 333, 3333)],
    )
    chosen = rankings.top_contracts(tx, co, k=3).select("address")
    assert_same_rows(
        rows(blocks.contract_monthly_difficulty(tx, bl, chosen)),
        [("0xa", "2016-10", 100), ("0xa", "2017-10", 300), ("0xb", "2017-09", 200), ("0xb", "2017-10", 1401)],
    )


def test_scam_totals(tables):
    tx, _, _, sc = tables
    assert_same_rows(
        rows(scams.scam_totals_by_category(tx, sc)),
        [("Phishing", 262000, 40), ("Scamming", 21000, Decimal(99 * E19 // 10))],
    )
    assert_same_rows(
        rows(scams.scam_totals_by_status(tx, sc)),
        [
            ("Phishing", "Active", 131000, 20),
            ("Phishing", "Offline", 131000, 20),
            ("Scamming", "Active", 21000, Decimal(99 * E19 // 10)),
        ],
    )


def test_fork_windows(tables):
    tx = tables[0]
    day = dt.date
    assert_same_rows(
        rows(forks.fork_daily_gas_price(tx)),
        [("Byzantium", day(2017, 10, 9), 3), ("Byzantium", day(2017, 10, 10), 5), ("Tangerine whistle", day(2016, 10, 18), 10)],
    )
    assert_same_rows(
        rows(forks.fork_daily_gas_price(tx, window_tz="+01:00")),
        [
            ("Byzantium", day(2017, 10, 8), 20),
            ("Byzantium", day(2017, 10, 9), 12),
            ("Byzantium", day(2017, 10, 10), 5),
            ("Tangerine whistle", day(2016, 10, 18), 10),
        ],
    )
    overlap = [Fork(day(2017, 10, 15), "first"), Fork(day(2017, 10, 16), "second")]
    assert_same_rows(
        rows(forks.fork_daily_gas_price(tx, forks=overlap)),
        [
            ("first", day(2017, 10, 8), 20),
            ("first", day(2017, 10, 9), 30),
            ("second", day(2017, 10, 9), 3),
            ("second", day(2017, 10, 10), 5),
        ],
    )
