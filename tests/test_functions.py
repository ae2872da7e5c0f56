"""Column expressions: exact sums and floors, calendar keys, strict parsing."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from weiscope.functions import (
    exact_mean,
    exact_sum,
    floor_div,
    midnight_epoch,
    parse_long,
    parse_wei,
    utc_day,
    utc_month,
)
from weiscope.functions.calendar import parse_utc_offset


def test_exact_sum_beyond_64_bits_and_negative(spark):
    big = 9_000_000_000_000_000_000
    rows = [(1, big), (1, big), (1, -5), (1, None), (2, -(2**63)), (2, 2**63 - 1), (3, None)]
    df = spark.createDataFrame(rows, "k int, x bigint")
    got = {r.k: r.s for r in df.groupBy("k").agg(exact_sum("x").alias("s")).collect()}
    assert got == {1: Decimal(2 * big - 5), 2: Decimal(-1), 3: None}


def test_exact_sum_of_int_columns(spark):
    df = spark.createDataFrame([(1, 2_000_000_000), (1, 2_000_000_000), (1, -7)], "k int, x int")
    assert df.groupBy("k").agg(exact_sum("x").alias("s")).first().s == Decimal(3_999_999_993)


def test_floor_div_is_exact(spark):
    df = spark.createDataFrame(
        [(Decimal(29999999), 30000000), (Decimal(-7), 2), (Decimal(8908169232568344), 363411)],
        "s decimal(38,0), n bigint",
    )
    got = [r.q for r in df.select(floor_div("s", "n").alias("q")).collect()]
    assert got == [0, -4, 24512657108]


def test_floor_div_matches_saved_monthly_means(spark):
    """Sums and counts with the floored means the original monthly jobs saved."""
    vectors = [
        (1084082528199181398629, 419164, 2586296838944139),
        (3197663942850, 419164, 7628670),
        (1662703037969682192, 28773, 57786919611082),
        (43543836232, 28773, 1513357),
        (961528182055074, 35364, 27189463354),
        (8908169232568344, 363411, 24512657108),
    ]
    df = spark.createDataFrame([(Decimal(s), n) for s, n, _ in vectors], "s decimal(38,0), n bigint")
    got = [r.q for r in df.select(floor_div("s", "n").alias("q")).collect()]
    assert got == [m for _, _, m in vectors]


def test_exact_mean_of_wide_totals(spark):
    df = spark.createDataFrame([(Decimal(10**20 + 3), 3), (Decimal(5), 0)], "s decimal(38,0), n bigint")
    got = [r.m for r in df.select(exact_mean("s", "n").alias("m")).collect()]
    assert got[0] == float(10**20 + 3) / 3 and got[1] is None


def test_calendar_keys_ignore_session_zone(spark):
    rows = [(1506815999,), (1506816000,), (-1,), (0,), (10**15,), (None,)]
    df = spark.createDataFrame(rows, "ts bigint")
    for zone in ("UTC", "Pacific/Kiritimati", "America/St_Johns"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [(r.d, r.m) for r in df.select(utc_day("ts").alias("d"), utc_month("ts").alias("m")).collect()]
        assert got == [
            (dt.date(2017, 9, 30), "2017-09"),
            (dt.date(2017, 10, 1), "2017-10"),
            (dt.date(1969, 12, 31), "1969-12"),
            (dt.date(1970, 1, 1), "1970-01"),
            (None, None),
            (None, None),
        ]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")


def test_midnights_in_fixed_zones():
    assert midnight_epoch(dt.date(2017, 10, 9)) == 1507507200
    assert midnight_epoch(dt.date(2017, 10, 9), parse_utc_offset("+01:00")) == 1507507200 - 3600
    assert parse_utc_offset("-05:30") == -(5 * 3600 + 30 * 60)


def test_strict_integer_parsing(spark):
    texts = ["+5", " 12 ", "-0", "1.5", "1e3", "0x1f", "１２", "", "NaN", "99999999999999999999", "\t7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.b, r.w) for r in df.select(parse_long("t").alias("b"), parse_wei("t").alias("w")).collect()]
    assert got == [
        (5, Decimal(5)),
        (12, Decimal(12)),
        (0, Decimal(0)),
        (None, None),
        (None, None),
        (None, None),
        (None, None),
        (None, None),
        (None, None),
        (None, Decimal(99999999999999999999)),
        (None, None),
    ]
    limited = df.select(parse_wei(F.lit("0" * 39 + "1"), max_digits=38).alias("w")).first().w
    assert limited is None


def test_quantiles_split_across_slices(spark):
    from weiscope.operators.quantiles import nearest_rank_quantiles

    # One big group and a few small ones, with repeated values, over many slices.
    rows = [("a", v % 997) for v in range(20000)] + [("b", 5), ("b", 5), ("b", 7), ("c", 1)]
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {r.g: (r.p50, r.p90, r.p10) for r in nearest_rank_quantiles(
        df, ["g"], "v", {"p50": 0.5, "p90": 0.9, "p10": 0.1}, slices=17
    ).collect()}
    import math

    def exact(values, q):
        values = sorted(values)
        return values[math.ceil(q * len(values)) - 1]

    for g in "abc":
        values = [v for k, v in rows if k == g]
        assert got[g] == (exact(values, 0.5), exact(values, 0.9), exact(values, 0.1))


def test_recommended_settings_scale_with_input():
    from weiscope.settings import recommended_settings

    small = recommended_settings(10 << 20, cores=8)
    huge = recommended_settings(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(huge["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"
