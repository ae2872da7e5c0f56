"""Judging web pages by URL rules and by the company that their hosts keep.

Rules say what to allow and block for some hosts and paths.  For all other pages the host
decides: trust starts at hosts whose pages the rules allow and follows links, distrust
starts at hosts whose pages they block and runs against the links, because a site that
links to spam is suspect and not the site it links to.  Both are personalised PageRanks.

Hosts are linked by hyperlinks and by articles that several of them publish.  Such an
article is a node of its own between its hosts, so even one that is copied everywhere adds
one edge per host and not one per pair.  All work is done by column expressions and joins.
"""

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weiscope.llm.tables import stored
from weiscope.operators.joins import join_spread, sized_broadcast

DAMPING = 0.75
ROUNDS = 16  # further rounds would add 0.75 ** 16, one per cent of the score
ROUNDS_PER_TABLE = 4
MIN_DISTRUST_RATIO = 2.0  # a host is blocked if its distrust exceeds its trust by this factor
MIN_ARTICLE_CHARS = 200
KINDS = ("trust", "distrust")

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINKED_HOST = r"""(?i)\bhref\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


class Rule(NamedTuple):
    """`verdict` (allow or block) for pages of `host` and its subdomains below `path`."""

    verdict: str
    host: str
    path: str = "/"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """What follows the first '://', up to the path; empty without one."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """The path of a URL without its query and fragment."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _article(html: Column) -> Column:
    """Digest of a page's article (the whole page if none is marked), null if it is short."""
    body = F.substring_index(F.substring_index(html, "<article", -1), "</article>", 1)
    return F.when(F.length(body) >= MIN_ARTICLE_CHARS, F.md5(body))


def host_edges(pages: DataFrame) -> DataFrame:
    """Weighted edges `src`, `dst`, `weight` between the nodes of the host graph.

    `pages` has a `host`, the `linked` hosts of each page and the digest of its `article`.
    A link counts once per page, a shared article once per host.  A host's links to itself
    and articles found on a single host are left out.
    """
    links = (
        pages.select(F.col("host").alias("src"), F.explode(F.array_distinct("linked")).alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count("*").cast("double").alias("weight"))
    )
    copies = stored(pages.where(F.col("article").isNotNull()).select("host", F.concat(F.lit("#"), "article").alias("article")).distinct(), "copies")
    shared = copies.groupBy("article").agg(F.count("*").alias("hosts")).where(F.col("hosts") > 1)
    ends = [F.struct(F.col(a).alias("src"), F.col(b).alias("dst")) for a, b in (("host", "article"), ("article", "host"))]
    both = copies.join(shared, "article", "left_semi").select(F.explode(F.array(*ends)).alias("edge"))
    return links.unionByName(both.select("edge.*", F.lit(1.0).alias("weight")))


def spread_scores(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, rounds: int = ROUNDS) -> DataFrame:
    """`trust` and `distrust` of every `node` that either of them reaches.

    `seeds` has a `node` with its starting `trust` and `distrust`.  Each is scaled to a sum
    of 1, so their sizes do not matter.  A node passes on its score in proportion to the
    weights of its edges: trust along them, distrust against them.
    """
    # Trust and distrust spread in the same rounds, over nodes of their own.
    own = lambda kind, node: F.concat(F.lit(f"{kind} "), F.col(node))
    ways = [F.struct(own("trust", "src").alias("node"), own("trust", "dst").alias("to"), "weight")]
    ways.append(F.struct(own("distrust", "dst").alias("node"), own("distrust", "src").alias("to"), "weight"))
    out = edges.select(F.explode(F.array(*ways)).alias("edge")).select("edge.*")
    total = out.groupBy("node").agg(F.sum("weight").alias("total"))
    shares = stored(join_spread(out, total, "node", "to").select("node", "to", (damping * F.col("weight") / F.col("total")).alias("share")), "shares")
    each = F.array(*[F.struct(own(kind, "node").alias("node"), F.col(kind).alias("score")) for kind in KINDS])
    start = stored(seeds.select(F.explode(each).alias("seed")).select("seed.*").where(F.col("score") > 0), "seeds")
    scores = start
    for done in range(1, rounds + 1):
        # The edges of a busy host are dealt to several tasks.
        moved = join_spread(shares, scores, "node", "to").select(F.col("to").alias("node"), (F.col("score") * F.col("share")).alias("score"))
        scores = start.unionByName(moved).groupBy("node").agg(F.sum("score").alias("score"))
        if done % ROUNDS_PER_TABLE == 0 or done == rounds:
            scores = stored(scores, "scores")
    named = F.split("node", " ", 2)
    scores = scores.select(named[0].alias("kind"), named[1].alias("node"), "score")
    # Score that reaches a node without edges is lost; scaling the sums makes up for it.
    sums = scores.groupBy("kind").agg(F.sum("score").alias("sum"))
    scaled = scores.join(F.broadcast(sums), "kind").select("node", "kind", (F.col("score") / F.col("sum")).alias("score"))
    return scaled.groupBy("node").agg(*[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind) for kind in KINDS])


def _with_rule(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add `rule` and `ruled`, the longest rule that fits each page and its verdict, or nulls."""
    rows = [F.struct(*map(F.lit, (r.host, len(r.host + r.path), r.path, r.host + r.path, r.verdict))) for r in rules]
    table = F.array(*rows).cast("array<struct<suffix:string,size:int,start:string,rule:string,ruled:string>>")
    listed = pages.sparkSession.range(1).select(F.inline(table))
    labels, count = F.split("host", r"\."), F.size(F.split("host", r"\."))
    suffixes = F.transform(F.sequence(F.lit(1), count), lambda i: F.array_join(F.slice(labels, i, count), "."))
    # As many rows per host as rules fit it.
    of_host = (
        pages.select("host")
        .distinct()
        .select("host", F.explode(suffixes).alias("suffix"))
        .join(sized_broadcast(listed), "suffix")
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(F.struct("size", "start", "rule", "ruled")), asc=False).alias("rules"))
    )
    fitting = F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"]))
    first = F.get(fitting, F.lit(0))
    return pages.join(sized_broadcast(of_host), "host", "left").select(*pages.columns, first["rule"].alias("rule"), first["ruled"].alias("ruled"))


def judge_pages(pages: DataFrame, rules: list[Rule], min_ratio: float = MIN_DISTRUST_RATIO) -> DataFrame:
    """Allow or block every page by its URL.

    `pages` needs `page_id`, `url` and `html`; other columns are ignored.  Returns `page_id`,
    `host`, `path`, `rule` (the longest rule that fits, else null) and `verdict`: the rule's,
    or else block if the host's distrust is above `min_ratio` times its trust.  Rows come
    back one for one.  A null URL, or one without '://', has an empty host and path, which no
    rule fits; such pages and hosts that no score reaches are allowed.  A null page has no links.
    """
    linked = F.transform(F.regexp_extract_all("html", F.lit(_LINKED_HOST), F.lit(1)), _ascii_lower)
    url = F.col("url")
    light = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), linked.alias("linked"), _article(F.col("html")).alias("article"))
    ruled = stored(_with_rule(light, rules), "ruled")
    named = ruled.where(F.col("host") != "")
    # Hosts that are only linked to count as one page at their root.
    linked_only = named.select(F.explode("linked").alias("host")).distinct().join(named.select("host").distinct(), "host", "left_anti")
    roots = _with_rule(linked_only.withColumn("path", F.lit("/")), rules)
    seeds = named.select("host", "ruled").unionByName(roots.select("host", "ruled")).groupBy(F.col("host").alias("node")).agg(
        *[F.avg((F.coalesce("ruled", F.lit("")) == verdict).cast("int")).alias(kind) for kind, verdict in (("trust", "allow"), ("distrust", "block"))]
    )
    scores = spread_scores(host_edges(named), seeds)
    suspect = scores.where((F.col("distrust") > min_ratio * F.col("trust")) & ~F.startswith("node", F.lit("#")))
    bad = sized_broadcast(stored(suspect.select(F.col("node").alias("host"), F.lit("block").alias("_by_host")), "suspect"))
    return ruled.join(bad, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "_by_host", F.lit("allow")).alias("verdict")
    )
