"""Graph search over transfer edges, expressed as iterated joins and aggregations.

Both algorithms run a small number of rounds; each round is a few shuffles over
edge tables, and its output is checkpointed to the session's checkpoint folder
(`spark.checkpoint.dir`), which cuts the lineage so later rounds neither grow
their plans nor recompute earlier rounds after a lost executor.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weiscope.checkpoints import checkpointed, written
from weiscope.operators.joins import fits_broadcast, join_spread


def numbered_nodes(nodes: DataFrame) -> tuple[DataFrame, Callable[[str], Column]]:
    """Give every `address` a `node` number, which takes far less room in shuffles than its text.

    Returns the distinct addresses with their numbers, and the function that numbers a column of
    them.  The numbers are hashes, taken anew until no two addresses share one.
    """
    names = checkpointed(nodes.select("address").distinct())
    for seed in range(100):

        def number(column: str, seed: int = seed) -> Column:
            return F.xxhash64(F.lit(seed), column)

        numbered = names.select("address", number("address").alias("node"))
        if numbered.groupBy("node").count().where(F.col("count") > 1).isEmpty():
            return numbered, number
    raise RuntimeError("found no numbers that tell all addresses apart")


def hops_from_sources(edges: DataFrame, sources: DataFrame, max_hops: int) -> DataFrame:
    """Fewest directed hops from any source to every address reachable within
    `max_hops`, sources themselves excluded.

    `edges` has columns `src`, `dst`; `sources` has a column `address`.  A
    breadth-first search: each round joins the newest frontier to the edges and
    keeps the addresses not reached before.  Duplicate edges are removed once
    up front, so repeated transfers change nothing.  A busy
    sender's edges are dealt to several tasks.
    """
    # The distinct edges stay spread by both ends, so no task holds all of a busy sender's.
    links = checkpointed(edges.select("src", "dst").distinct())
    reached = checkpointed(sources.select("address").distinct().withColumn("hops", F.lit(0)))
    frontier = reached
    for hop in range(1, max_hops + 1):
        step = (
            join_spread(links, frontier.select(F.col("address").alias("src")), "src", "dst")
            .select(F.col("dst").alias("address"))
            .distinct()
            .join(reached, "address", "left_anti")
            .withColumn("hops", F.lit(hop))
        )
        frontier = checkpointed(step)
        reached = reached.unionByName(frontier)
    return reached.where(F.col("hops") >= 1)


def _normalized(pairs: DataFrame) -> DataFrame:
    """Undirected edges as distinct (u, v) with u < v."""
    return (
        pairs.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node of its neighbourhood."""
    both = edges.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        edges.select(F.col("v").alias("x"), F.col("u").alias("y"))
    )
    smallest = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
    larger = join_spread(both.where(F.col("y") > F.col("x")), smallest, "x", "y")
    return _normalized(larger.select(F.col("y").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smaller = edges.select(F.col("v").alias("x"), F.col("u").alias("y"))
    smallest = smaller.groupBy("x").agg(F.min("y").alias("m"))
    linked = join_spread(smaller, smallest, "x", "y").select(F.col("y").alias("a"), F.col("m").alias("b"))
    own = smallest.select(F.col("x").alias("a"), F.col("m").alias("b"))
    return _normalized(linked.unionByName(own))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every component is a star around its smallest node: no node is
    both the smaller end of one edge and the larger end of another, and no node
    is the larger end of two edges.  Then every larger end has exactly one
    neighbour, smaller than itself and smaller than all of that neighbour's other
    neighbours, so it is its component's minimum and neither step changes the
    edges any more.  (Without the second condition a node linked to two smaller
    nodes would join two stars that still need merging.)  One tagged
    aggregation per node decides it."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("_small"), F.lit(0).alias("_large")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("_small"), F.lit(1).alias("_large"))
    )
    unfinished = (
        ends.groupBy("node")
        .agg(F.max("_small").alias("_small"), F.sum("_large").alias("_large"))
        .where(((F.col("_small") == 1) & (F.col("_large") > 0)) | (F.col("_large") > 1))
    )
    return unfinished.limit(1).count() == 0


def connected_components(edges: DataFrame, nodes: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    `edges` has columns `a`, `b` (direction ignored), `nodes` a column `address`.
    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), until every
    component is a star around its smallest node.
    Convergence takes O(log^2 n) rounds; not converging within `max_rounds` raises
    instead of returning partial labels.
    """
    current = checkpointed(_normalized(edges.select("a", "b")))
    for _ in range(max_rounds):
        current = checkpointed(_small_star(_large_star(current)))
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # In a star forest every larger end has exactly one edge, to its component's minimum.
    labels = current.select(F.col("v").alias("address"), F.col("u").alias("component"))
    return (
        nodes.select("address")
        .distinct()
        .join(labels, "address", "left")
        .select("address", F.coalesce("component", "address").alias("component"))
    )


def pagerank(links: DataFrame, nodes: DataFrame, damping: float = 0.85, error: float = 0.005, max_rounds: int = 200) -> DataFrame:
    """The `rank` of every node (`address`) in the graph of distinct `links` (`src`, `dst`).

    Ranks sum to 1 and each is within `error`, relative, of the exact solution, in which nodes
    without outgoing links pass their rank to all nodes alike.  That solution is a multiple of
    the one where such rank is simply lost, so the rounds leave it out and scale at the end.

    Each round passes on what the last one added.  What is still to come is below `error`
    times the result once no node is passed more than `error` times its own starting rank.  Only
    nodes with links both in and out take part in the rounds: nodes that nothing links to keep
    their starting rank, and nodes without outgoing links are added up once at the end.
    """
    degrees = links.groupBy("src").agg(F.count(F.lit(1)).alias("_links"))
    weighted = checkpointed(
        join_spread(links, degrees, "src", "dst").select("src", "dst", (F.lit(damping) / F.col("_links")).alias("_share"))
    )
    core = weighted.select(F.col("src").alias("address")).distinct().join(weighted.select(F.col("dst").alias("address")).distinct(), "address", "left_semi")
    core = checkpointed(core)
    inner = checkpointed(weighted.join(core.withColumnRenamed("address", "dst"), "dst", "left_semi"))

    def passed_on(edges: DataFrame, amounts: DataFrame) -> DataFrame:
        moved = join_spread(edges, amounts.withColumnRenamed("address", "src"), "src", "dst")
        return moved.groupBy(F.col("dst").alias("address")).agg(F.sum(F.col("_share") * F.col("rank")).alias("rank"))

    # Ranks are in units of a node's starting rank.
    start = weighted.select(F.col("src").alias("address"), F.lit(1.0).alias("rank")).distinct()
    total, added = start, start
    for _ in range(max_rounds):
        added = checkpointed(passed_on(inner, added))
        total = checkpointed(total.unionByName(added).groupBy("address").agg(F.sum("rank").alias("rank")))
        largest = added.agg(F.max("rank")).first()[0]
        if largest is None or largest <= error:
            break
    else:
        raise RuntimeError(f"ranks did not settle in {max_rounds} rounds")
    ends = weighted.join(core.withColumnRenamed("address", "dst"), "dst", "left_anti")
    ranks = checkpointed(
        nodes.select("address", F.lit(0.0).alias("rank"))
        .unionByName(total.select("address", (F.col("rank") - 1).alias("rank")))
        .unionByName(passed_on(ends, total))
        .groupBy("address")
        .agg((F.sum("rank") + 1).alias("rank"))
    )
    whole = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("address", (F.col("rank") / F.lit(whole)).alias("rank"))


def inflow_shares(links: DataFrame, sources: DataFrame, max_hops: int) -> DataFrame:
    """How much of what each node received came from the sources, within `max_hops` links.

    `links` has distinct pairs `src`, `dst` with a positive `weight`.  What a node passes on is
    mixed like what it received; sources always pass on their own.  Returns `address`, the whole
    weight `received` and the `share` of every node with a share above 0, sources excluded.
    """
    received = checkpointed(links.groupBy(F.col("dst").alias("address")).agg(F.sum("weight").alias("received")))
    origins = checkpointed(sources.select("address").distinct())
    parts = join_spread(links, received.withColumnRenamed("address", "dst"), "dst", "src")
    parts = checkpointed(
        parts.join(origins.withColumnRenamed("address", "dst"), "dst", "left_anti")
        .select("src", "dst", (F.col("weight").cast("double") / F.col("received").cast("double")).alias("_part"))
    )
    from_sources = origins.withColumn("share", F.lit(1.0))
    mixed = from_sources.limit(0)
    for _ in range(max_hops):
        passing = from_sources.unionByName(mixed).withColumnRenamed("address", "src")
        moved = join_spread(parts, passing, "src", "dst")
        mixed = checkpointed(moved.groupBy(F.col("dst").alias("address")).agg(F.sum(F.col("_part") * F.col("share")).alias("share")))
    # Rounding can carry a sum of parts just above the whole.
    return mixed.join(received, "address").select("address", "received", F.least("share", F.lit(1.0)).alias("share"))


def earliest_arrivals(moves: DataFrame, sources: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """When something that starts at the sources can first reach every other address, moving
    along `moves` (`src`, `dst`, `at`) in order of time, and in how few moves.

    A move can follow another at the same time.  Each round extends the paths by one move,
    from the addresses whose arrival the last round brought forward, and keeps the earliest
    arrival of each address.  Returns `address`, `arrived` and `hops`.
    """
    steps = checkpointed(moves.select("src", "dst", "at").distinct())
    origins = checkpointed(sources.select("address").distinct())
    newest = origins.withColumn("arrived", F.lit(None).cast("bigint"))
    best = None
    for hops in range(1, max_rounds + 1):
        from_newest = join_spread(steps, newest.select(F.col("address").alias("src"), "arrived"), "src", "dst")
        reached = (
            from_newest.where(F.col("arrived").isNull() | (F.col("at") >= F.col("arrived")))
            .groupBy(F.col("dst").alias("address"))
            .agg(F.min("at").alias("_now"))
            .join(origins, "address", "left_anti")
        )
        known = best if best is not None else origins.select("address", F.lit(0).cast("bigint").alias("arrived"), F.lit(0).alias("hops")).limit(0)
        merged = checkpointed(
            known.join(reached, "address", "full_outer").select(
                "address",
                F.least("arrived", "_now").alias("arrived"),
                F.coalesce("hops", F.lit(hops)).alias("hops"),
                (F.col("_now").isNotNull() & (F.col("arrived").isNull() | (F.col("_now") < F.col("arrived")))).alias("_earlier"),
            )
        )
        newest, best = merged.where("_earlier").select("address", "arrived"), merged.drop("_earlier")
        if newest.isEmpty():
            return best
    raise RuntimeError(f"paths of more than {max_rounds} moves")


def directed_triangles(links: DataFrame) -> DataFrame:
    """All circles of three different nodes: `a` links to `b`, `b` to `c` and `c` to `a`, with `a`
    the smallest, and the `weight` of the links as `ab`, `bc` and `ca`.

    `links` has distinct pairs `src`, `dst` with a `weight`.  Every circle is looked for at the one
    of its nodes that has the fewest ways through, links in times links out, so a hub never lists
    its neighbours; the paths looked at are at most the number of links to the power of 1.5.  They
    carry no weights; these are looked up for the circles found.
    """
    links = checkpointed(links.where(F.col("src") != F.col("dst")).select("src", "dst", "weight"))
    sides = [F.struct(F.col(end).alias("node"), F.lit(n_in).alias("n_in"), F.lit(1 - n_in).alias("n_out")) for end, n_in in (("src", 0), ("dst", 1))]
    counts = links.select(F.explode(F.array(*sides)).alias("s")).groupBy("s.node").agg(F.sum("s.n_in").alias("n_in"), F.sum("s.n_out").alias("n_out"))
    ways = F.col("n_in").cast("double") * F.col("n_out")
    # No circle leads through a node that has links in one direction only.
    passable = checkpointed(counts.select("node", ways.alias("ways")).where("ways > 0"))
    ranked = join_spread(links.select("src", "dst"), passable.select(F.col("node").alias("src"), F.col("ways").alias("_src_ways")), "src", "dst")
    ranked = join_spread(ranked, passable.select(F.col("node").alias("dst"), F.col("ways").alias("_dst_ways")), "dst", "src")
    leads_in = F.struct("_dst_ways", "dst") < F.struct("_src_ways", "src")
    arms = checkpointed(ranked.select("src", "dst", leads_in.alias("leads_in")))

    # From x to y, on to z and back to x, which has the fewest ways through.
    back = arms.where("leads_in").select(F.col("dst").alias("x"), F.col("src").alias("z"))
    out = arms.where(~F.col("leads_in")).select(F.col("src").alias("x"), F.col("dst").alias("y"))
    circles = back.join(out, "x").where(F.col("y") != F.col("z"))
    for leg in ("yz", "xy", "zx"):
        circles = circles.join(links.select(F.col("src").alias(leg[0]), F.col("dst").alias(leg[1]), F.col("weight").alias(leg)), [*leg])
    turns = [("x", "y", "z", "xy", "yz", "zx"), ("y", "z", "x", "yz", "zx", "xy"), ("z", "x", "y", "zx", "xy", "yz")]
    from_smallest = F.least(*[F.struct(*[F.col(c).alias(n) for c, n in zip(turn, ("a", "b", "c", "ab", "bc", "ca"))]) for turn in turns])
    return circles.select(from_smallest.alias("t")).select("t.*")


def _best_moves(links: DataFrame, places: DataFrame, ends: int, turn: int, is_small: bool) -> DataFrame:
    """Put half of the nodes into the neighbouring community that gains most by them.

    If all moved at once, neighbours would only change places.  `moved` tells who did.
    `is_small` tells that `places` can be sent to every task.
    """

    def look_up(many: DataFrame, one: DataFrame, key: str, spread_by: str) -> DataFrame:
        return many.join(F.broadcast(one), key) if is_small else join_spread(many, one, key, spread_by)

    has_turn = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
    sizes = places.groupBy("community").agg(F.sum("degree").alias("_size"))
    near = look_up(links.where(has_turn), places.select(F.col("node").alias("other"), "community"), "other", "node")
    own = places.where(has_turn).select("node", "community", F.lit(0).cast("bigint").alias("weight"))
    choices = near.select("node", "community", "weight").unionByName(own).groupBy("node", "community").agg(F.sum("weight").alias("weight"))
    choices = look_up(choices, sizes, "community", "node")
    choices = look_up(choices, places.select("node", "degree", F.col("community").alias("_own")), "node", "community")
    stays = F.col("community") == F.col("_own")
    others = F.col("_size") - F.when(stays, F.col("degree")).otherwise(0)
    gain = F.col("weight") - F.col("degree").cast("double") * others / F.lit(ends) + F.when(stays, 1e-9).otherwise(0.0)
    best = choices.groupBy("node").agg(F.max_by("community", gain).alias("_best"))
    # Not a union of both halves: Spark would join the conditions of all rounds into one.
    return places.join(F.broadcast(best) if is_small else best, "node", "left").select(
        "node",
        F.coalesce("_best", "community").alias("community"),
        "degree",
        F.coalesce(F.col("_best") != F.col("community"), F.lit(False)).alias("moved"),
    )


# Up to so many nodes are sent to every task; the tables sent in a round pass through the driver's memory.
PLACES_SENT = 100_000


def _settle(links: DataFrame, places: DataFrame, ends: int, rounds: int) -> DataFrame:
    """Repeat the best moves until hardly any node still moves."""
    is_small = fits_broadcast(places, PLACES_SENT)
    for turn in range(rounds):
        places = written(_best_moves(links, places, ends, turn, is_small))
        moved, nodes = places.agg(F.count_if("moved"), F.count(F.lit(1))).first()
        if moved <= 0.01 * nodes:
            break
    return places.drop("moved")


def communities(edges: DataFrame, nodes: DataFrame, rounds: int = 6) -> DataFrame:
    """Divide the graph so that far more links stay inside communities than chance would give.

    `edges` has columns `a`, `b` (direction and repeats ignored), `nodes` a column `address`.
    Returns every `address` with the smallest one of its `community`; a node without links is
    its own.  Looks for a high modularity as Blondel et al., "Fast unfolding of communities in
    large networks" (2008), do: nodes move between communities, then each community becomes one
    node of a smaller graph, until no more of them merge.  At last, single nodes move once more.
    """
    numbered = written(nodes.select("address").distinct().withColumn("node", F.monotonically_increasing_id()))
    pairs = join_spread(_normalized(edges), numbered.select(F.col("address").alias("u"), F.col("node").alias("a")), "u", "v")
    pairs = join_spread(pairs, numbered.select(F.col("address").alias("v"), F.col("node").alias("b")), "v", "a")
    directions = F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")), F.struct(F.col("b").alias("node"), F.col("a").alias("other"))))
    links = written(pairs.select(directions.alias("e")).select("e.*", F.lit(1).cast("bigint").alias("weight")))
    degrees = written(links.groupBy("node").agg(F.sum("weight").alias("degree")))
    ends = max(1, links.count())

    # `home` says which node of the present, smaller graph each node has become part of.
    home = degrees.withColumn("community", F.col("node"))
    small_links, small_nodes, count = links, degrees, degrees.count()
    while count:
        places = _settle(small_links, small_nodes.withColumn("community", F.col("node")), ends, rounds)
        merged = places.select("node", F.col("community").alias("_into"))
        home = written(
            join_spread(home.withColumnRenamed("node", "_node"), merged.withColumnRenamed("node", "community"), "community", "_node")
            .select(F.col("_node").alias("node"), "degree", F.col("_into").alias("community"))
        )
        small_nodes = written(places.groupBy(F.col("community").alias("node")).agg(F.sum("degree").alias("degree")))
        before, count = count, small_nodes.count()
        if count > 0.9 * before:
            break
        joined = join_spread(small_links, merged, "node", "other").select(F.col("_into").alias("_from"), "other", "weight")
        joined = join_spread(joined, merged.withColumnRenamed("node", "other"), "other", "_from").where(F.col("_from") != F.col("_into"))
        small_links = written(joined.groupBy(F.col("_from").alias("node"), F.col("_into").alias("other")).agg(F.sum("weight").alias("weight")))
    home = _settle(links, home, ends, rounds)

    placed = written(numbered.join(home, "node", "left").select("address", F.coalesce("community", "node").alias("community")))
    names = placed.groupBy("community").agg(F.min("address").alias("_name"))
    return join_spread(placed, names, "community", "address").select("address", F.col("_name").alias("community"))
