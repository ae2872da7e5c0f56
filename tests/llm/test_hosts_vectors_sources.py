"""Host trust, whitening and source divergence against brute force on made-up rows."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from weiscope.llm.host_trust import Rule, judge_pages, spread_scores
from weiscope.llm.source_divergence import divergence
from weiscope.llm.whitening import whiten

RULES = [Rule("allow", "good.org"), Rule("block", "bad.org"), Rule("allow", "bad.org", "/press/"), Rule("block", "org", "/spam")]
PAGES = "page_id long, url string, html string, host string, rule int"


def link(host: str) -> str:
    return f'<p><a class="x" href="https://{host}/a?b">more</a></p>'


def test_pages_follow_rules_and_then_their_hosts(spark):
    article = "<article>" + "the same words on both hosts " * 10 + "</article>"
    pages = [
        (1, "http://Good.org/a", link("liked.net"), "clash", 1),
        (2, "http://www.bad.org/b?x=/press/", None, None, None),
        (3, "https://bad.org/press/c#d", article, None, None),
        (4, "http://liked.net", "", None, None),
        (5, "http://farm.net/x", link("worse.BAD.org") * 3 + link("farm.net"), None, None),
        (6, "http://mirror.net/x", "other head" + article, None, None),
        (7, "http://alone.net/x://y/z", "x", None, None),
        (8, "http://sub.alone.org/spammer", "x", None, None),
        (9, None, article, None, None),
        (10, "no address", link("bad.org"), None, None),
        (10, "no address", link("bad.org"), None, None),
    ]
    got = sorted(tuple(r) for r in judge_pages(spark.createDataFrame(pages, PAGES), RULES).fillna("-").collect())
    assert got == [
        (1, "good.org", "/a", "good.org/", "allow"),
        (2, "www.bad.org", "/b", "bad.org/", "block"),
        (3, "bad.org", "/press/c", "bad.org/press/", "allow"),
        (4, "liked.net", "", "-", "allow"),
        (5, "farm.net", "/x", "-", "block"),
        (6, "mirror.net", "/x", "-", "allow"),
        (7, "alone.net", "/x://y/z", "-", "allow"),
        (8, "sub.alone.org", "/spammer", "org/spam", "block"),
        (9, "", "", "-", "allow"),
        (10, "", "", "-", "allow"),
        (10, "", "", "-", "allow"),
    ]
    assert judge_pages(spark.createDataFrame([], PAGES), RULES).count() == 0


def test_scores_are_personalised_page_ranks(spark):
    names, damping = "abcdef", 0.6
    edges = [("a", "b", 2.0), ("a", "c", 1.0), ("b", "c", 1.0), ("c", "a", 4.0), ("d", "c", 1.0), ("e", "d", 3.0)]
    seeds = [("a", 1.0, 0.0), ("d", 0.5, 0.0), ("c", 0.0, 0.2), ("f", 0.0, 0.1)]
    rows = spread_scores(
        spark.createDataFrame(edges, "src string, dst string, weight double"),
        spark.createDataFrame(seeds, "node string, trust double, distrust double"),
        damping,
        rounds=60,
    ).collect()
    got = {r.node: (r.trust, r.distrust) for r in rows}
    for which in (0, 1):
        moves, start = np.zeros((6, 6)), np.zeros(6)
        for src, dst, weight in edges:
            src, dst = (src, dst) if which == 0 else (dst, src)
            moves[names.index(dst), names.index(src)] = weight
        moves /= np.maximum(moves.sum(axis=0), 1e-9)
        for node, *seed in seeds:
            start[names.index(node)] = seed[which]
        ranks = np.linalg.solve(np.eye(6) - damping * moves, start)
        ranks /= ranks.sum()
        assert np.allclose([got.get(n, (0, 0))[which] for n in names], ranks, atol=1e-9)


def test_whitened_vectors_match_a_local_solution(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3
    odd = [(1, None), (2, []), (3, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (4, [float("nan")] * 6), (5, [float("inf")] * 6), (6, [1.0, 2.0])]
    rows = [(i + 10, p.tolist()) for i, p in enumerate(points)] + [(10, points[0].tolist())]
    table = spark.createDataFrame([(i, v, 0.0) for i, v in odd + rows], "vec_id long, embedding array<double>, whitened double")
    result = whiten(table.repartition(5), 4)
    got = sorted((r.vec_id, r["values"], int(r.deviation), r.whitened) for r in result.rows.collect())
    values = np.floor(1024 * np.array([v for _, v in sorted(rows)])).astype(np.int64)
    assert result.n == len(got) == 301 and [g[0] for g in got] == sorted(i for i, _ in rows)
    assert [g[2] for g in got] == ((301 * values - values.sum(axis=0)) ** 2).sum(axis=1).tolist()
    centred = values - values.mean(axis=0)
    variances, vectors = np.linalg.eigh(centred.T @ centred / 301)
    expected = centred @ vectors[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    whitened = np.array([g[3] for g in got])
    assert np.allclose(np.abs(whitened), np.abs(expected)) and np.allclose(np.abs((whitened * expected).mean(axis=0)), 1)
    assert np.allclose(result.explained, variances[::-1][:4] / variances.sum()) and result.identity_error < 1e-9


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 5], ids=["none", "one", "equal"])
def test_vectors_without_variance_have_no_components(spark, vectors):
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    result = whiten(table, 2)
    assert result.explained == [] and [r.whitened for r in result.rows.collect()] == [[] for _ in vectors]


def expected_divergence(rows, min_documents, top):
    words, lower = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"), str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    documents, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        found = Counter(w.translate(lower) for w in words.findall(text or ""))
        sources[lang or ""].add(source or "")
        documents[lang or ""].update(found.keys())
        counts[lang or "", source or ""].update(found)
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= min_documents]

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        usual = shares(sum((counts[lang, s] for s in names), Counter()))
        own = {s: shares(counts[lang, s]) for s in names}
        for source in names:
            apart = [(sum(abs(own[source][t] - own[o][t]) for t in kept), o) for o in names if o != source]
            above = [(own[source][t] - usual[t], t) for t in kept if counts[lang, source][t] and own[source][t] > usual[t]]
            for part, found in (("pair", apart), ("term", above)):
                ranked = sorted(found, key=lambda f: (-f[0], f[1].encode()))[: top if part == "term" else None]
                yield from ((lang, source, part, item, value, rank + 1) for rank, (value, item) in enumerate(ranked))


def test_source_divergence_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vocabulary = ["The", "the", "Été", "été", "x\u00a0y", "don't", "a1b", "naïve", "😀", "Z"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [
        (" ".join(rng.choice(vocabulary, size=int(rng.integers(0, 12)))), str(rng.choice(["en", "de"])), f"s{int(rng.integers(0, 5))}")
        for _ in range(150)
    ]
    rows += [("the same text", "en", f"s{i % 2}") for i in range(40)] + [(None, None, None), ("", "xx", "only"), ("", "en", "empty"), ("wa " * 30_000, "de", "long")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, count int")
    for min_documents, top in ((3, 4), (1000, 4)):
        got = [tuple(r) for r in divergence(table, min_documents, top).collect()]
        assert sorted(got) == sorted(expected_divergence(rows, min_documents, top))
    assert divergence(table.limit(0)).count() == 0
