"""Graph jobs against brute-force Python searches, approximate jobs against exact counts."""

import math
import random
from collections import Counter, defaultdict, deque

import pytest

from conftest import duck
from weiscope.operators.graph import connected_components, hops_from_sources
from weiscope.plans import jobs


def _rows(tables_dir, sql):
    return duck(tables_dir).execute(sql).fetchall()


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_scam_fund_reach_matches_bfs(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    edges = _rows(
        tables_dir,
        "SELECT from_address, to_address FROM transactions "
        "WHERE value > 0 AND to_address IS NOT NULL AND to_address <> ''",
    )
    sources = {a for (a,) in _rows(tables_dir, "SELECT address FROM scams")}
    out = defaultdict(set)
    for s, d in edges:
        out[s].add(d)
    hops = {a: 0 for a in sources}
    queue = deque(sources)
    while queue:
        a = queue.popleft()
        if hops[a] == 3:
            continue
        for b in out[a]:
            if b not in hops:
                hops[b] = hops[a] + 1
                queue.append(b)
    expected = {a: h for a, h in hops.items() if h >= 1}
    got = {r.address: r.hops for r in jobs.scam_fund_reach(spark, tables_dir).collect()}
    assert len(expected) > 0
    assert got == expected


def _union_find_labels(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(members) for members in groups.values() for n in members}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_address_components_match_union_find(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    tx = _rows(tables_dir, "SELECT from_address, to_address FROM transactions")
    nodes = {f for f, _ in tx if f is not None} | {t for _, t in tx if t}
    pairs = [(f, t) for f, t in tx if t]
    expected = _union_find_labels(pairs, nodes)
    got = {r.address: r.component for r in jobs.address_components(spark, tables_dir).collect()}
    assert got == expected


def test_components_on_a_long_chain(spark):
    # A path 0-1-2-...-199 plus a separate pair and a lone node.
    names = [f"n{i:03d}" for i in range(200)]
    pairs = list(zip(names, names[1:])) + [("x1", "x2")]
    edges = spark.createDataFrame(pairs, "a string, b string")
    nodes = spark.createDataFrame([(n,) for n in names + ["x1", "x2", "lone"]], "address string")
    got = {r.address: r.component for r in connected_components(edges, nodes).collect()}
    assert all(got[n] == "n000" for n in names)
    assert got["x2"] == "x1" and got["lone"] == "lone"


def test_components_when_a_node_joins_two_stars(spark):
    # After one round this graph has no node that is both a smaller and a larger
    # end, yet 3 hangs off both 1 and 2: the search must go on until 2 and 5
    # are relabelled 1.
    edges = spark.createDataFrame([("1", "3"), ("3", "4"), ("4", "5"), ("2", "5")], "a string, b string")
    nodes = spark.createDataFrame([(n,) for n in "12345"], "address string")
    got = {r.address: r.component for r in connected_components(edges, nodes).collect()}
    assert got == {n: "1" for n in "12345"}


def test_components_of_random_graphs_match_union_find(spark):
    # Three hundred sparse random graphs with 2 to 40 nodes and up to one edge
    # per node (repeats and self-links included), run as one disjoint union;
    # sparse graphs have the long paths that take several rounds to merge.
    rng = random.Random(7)
    pairs, nodes = [], []
    for g in range(300):
        names = [f"g{g:03d}n{rng.randrange(1000):03d}" for _ in range(rng.randint(2, 40))]
        nodes += names
        pairs += [(rng.choice(names), rng.choice(names)) for _ in range(rng.randint(0, len(names)))]
    edges = spark.createDataFrame(pairs, "a string, b string")
    node_df = spark.createDataFrame([(n,) for n in nodes], "address string")
    got = {r.address: r.component for r in connected_components(edges, node_df).collect()}
    assert got == _union_find_labels(pairs, set(nodes))


def test_hops_ignore_repeated_edges(spark):
    edges = spark.createDataFrame([("s", "a"), ("s", "a"), ("a", "b"), ("b", "s"), ("b", "c")], "src string, dst string")
    sources = spark.createDataFrame([("s",)], "address string")
    got = {r.address: r.hops for r in hops_from_sources(edges, sources, 2).collect()}
    assert got == {"a": 1, "b": 2}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_approx_senders_within_five_percent(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    exact = dict(
        _rows(
            tables_dir,
            "SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m'), count(DISTINCT from_address) "
            "FROM transactions WHERE block_timestamp IS NOT NULL GROUP BY 1",
        )
    )
    got = {r.month: r.senders_estimate for r in jobs.approx_monthly_active_senders(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_approx_quantiles_rank_error(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    prices = defaultdict(list)
    for m, p in _rows(
        tables_dir,
        "SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m'), gas_price FROM transactions "
        "WHERE gas_price IS NOT NULL AND block_timestamp IS NOT NULL",
    ):
        prices[m].append(p)
    got = {r.month: r for r in jobs.approx_gas_price_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(prices)
    for m, values in prices.items():
        values.sort()
        n = len(values)
        for q, v in ((0.5, got[m].p50), (0.9, got[m].p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_heavy_recipients_bounds(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    counts = Counter(
        t for (t,) in _rows(tables_dir, "SELECT to_address FROM transactions WHERE to_address IS NOT NULL")
    )
    total = sum(counts.values())
    got = {r.to_address: r.tx_count_estimate for r in jobs.approx_heavy_recipients(spark, tables_dir).collect()}
    must = {a for a, c in counts.items() if c >= 0.01 * total}
    assert must and must <= set(got)
    for a, est in got.items():
        assert counts[a] >= 0.009 * total
        assert abs(est - counts[a]) <= 0.001 * total
