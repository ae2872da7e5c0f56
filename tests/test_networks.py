"""Graph, session and cluster jobs against brute force."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import duck
from weiscope.operators import graph
from weiscope.operators.joins import fits_broadcast
from weiscope.plans import activity, gas, jobs

TX = "from_address string, to_address string, value decimal(38,0), block_number long"


def test_money_arrives_first_along_paths_in_time(spark, odd):
    tables = duck(odd)
    sources = {a for (a,) in tables.execute("SELECT DISTINCT address FROM scams").fetchall()}
    moves = tables.execute("SELECT DISTINCT from_address, to_address, block_number FROM transactions WHERE value > 0 AND to_address <> ''").fetchall()
    arrived, hops, before = {}, {}, {s: -1 for s in sources}
    for hop in range(1, 1000):
        now = dict(before)
        for a, b, at in moves:
            if b not in sources and a in before and at >= before[a] and at < now.get(b, at + 1):
                now[b] = at
                hops.setdefault(b, hop)
        if now == before:
            break
        before = now
    arrived = {a: at for a, at in before.items() if a not in sources}
    got = jobs.scam_fund_reach_in_time(spark, odd).collect()
    assert_same_rows(got, [(a, at, hops[a]) for a, at in arrived.items()])
    within = {r.address: r.hops for r in jobs.scam_fund_reach(spark, odd).collect()}
    assert all(within[r.address] <= r.hops for r in got if r.hops <= 3)


def test_contracts_lie_nearest_to_their_own_type(spark, odd):
    rows = jobs.contract_types(spark, odd).collect()
    points = np.log1p([[r.tx_count, r.senders, float(max(r.total_value, 0))] for r in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    types = np.array([r.type for r in rows])
    assert set(types) == set(range(5))
    assert len({(r.tx_count, r.senders, r.total_value, r.type) for r in rows}) == len({(r.tx_count, r.senders, r.total_value) for r in rows})
    means = np.array([points[types == t].mean(axis=0) for t in range(5)])
    apart = np.linalg.norm(points[:, None] - means[None], axis=2)
    assert (apart[np.arange(len(rows)), types] <= apart.min(axis=1) + 1e-9).mean() >= 0.99


def test_exact_quantiles_without_reused_exchanges(spark, sf001):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = jobs.monthly_gas_price_quantiles(spark, sf001).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert_same_rows(got, duck(sf001).execute(activity.MONTHLY_GAS_PRICE_QUANTILES_SQL).fetchall())


def test_price_advice_does_not_depend_on_stretches(spark):
    rng = np.random.default_rng(8)
    rows = [(int(b), int(p)) for b, p in zip(rng.integers(0, 400, 300), rng.integers(0, 50, 300))]
    tx = spark.createDataFrame(rows + [(401, None)], "block_number long, gas_price long")
    entries = {b: min(p for x, p in rows if x == b and p) for b in sorted({b for b, p in rows if p})}
    expected, past = [], []
    for block, price in entries.items():
        last = sorted(past[-20:])
        expected.append((block, price, *[last[-(-share * len(last) // 100) - 1] if last else None for share in (35, 60, 90)]))
        past.append(price)
    for per_task in (20, 33, 10**6):
        assert_same_rows(gas.gas_price_advice(tx, 20, per_task).collect(), expected)


def test_wide_tables_are_not_broadcast(spark):
    rows = [("x" * 1000, [1, 2], Decimal(i)) for i in range(50)] + [(None, None, None)]
    table = spark.createDataFrame(rows, "name string, parts array<int>, amount decimal(38,0)")
    assert fits_broadcast(table) and fits_broadcast(table, 51, 60_000) and fits_broadcast(table.limit(0), 0)
    assert not fits_broadcast(table, 50) and not fits_broadcast(table, 51, 50_000)


def _stop_and_name_type(links, *rest):
    raise RuntimeError(f"nodes are {dict(links.dtypes)['src']}")


def test_triangles_are_only_looked_for_where_money_can_go_round(spark, monkeypatch):
    kept, keep = [], graph.checkpointed
    monkeypatch.setattr(graph, "checkpointed", lambda df: kept.append(keep(df)) or kept[-1])
    one_way = [(i, 1, 9) for i in range(10, 40)] + [(1, i, 9) for i in range(40, 70)]
    links = spark.createDataFrame([(2, 3, 5), (3, 1, 6), (1, 2, 4), (2, 2, 7), *one_way], "src long, dst long, weight long")
    assert [tuple(r) for r in graph.directed_triangles(links).collect()] == [(1, 2, 3, 4, 5, 6)]
    assert kept[-1].count() == 3


def test_triangles_of_dense_links_match_brute_force(spark):
    rng = np.random.default_rng(9)
    weights = {(int(a), int(b)): i for i, (a, b) in enumerate(rng.integers(0, 25, (250, 2)) ** 2 // 25)}
    found = graph.directed_triangles(spark.createDataFrame([(*k, w) for k, w in weights.items()], "src long, dst long, weight long"))
    expected = [
        (a, b, c, weights[a, b], weights[b, c], weights[c, a])
        for a, b in weights for c in range(25) if a < min(b, c) and b != c and (b, c) in weights and (c, a) in weights
    ]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected) and len(expected) > 100


def test_only_small_tables_of_communities_are_sent_to_every_task(spark, monkeypatch):
    sent = []

    def no_moves(links, places, ends, turn, is_small):
        sent.append(is_small)
        return places.withColumn("moved", F.lit(False))

    monkeypatch.setattr(graph, "_best_moves", no_moves)
    for nodes in (1000, 300_000):
        places = spark.range(nodes).select(F.col("id").alias("node"), F.col("id").alias("community"), F.lit(1).alias("degree"))
        graph._settle(places, places, nodes, 1)
    assert sent == [True, False]
