"""Nearest vectors by inner product, through navigable small-world graphs.

Vectors are dealt into shards of bounded size.  Each shard becomes a hierarchy of graphs
over growing samples of its vectors, stored as flat arrays of neighbours: a search finds
its way on the sparse upper graphs and then follows the links of the full one.  Queries go
to every shard in blocks, and the best of all shards are merged.  Equal vectors are one
node, so that a vector with many copies doesn't fill its neighbours' links.
"""

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weiscope.llm.tables import stored

SHARD_VECTORS = 8_192
QUERY_BLOCK = 2_048
LINKS = 32
BUILD_BEAM = 64
SEARCH_BEAM = 160
_BATCH = 256
_STEPS = 8


class VectorGraph:
    """Graphs over the first 1/LINKS^l vectors of a random order, the smallest first."""

    def __init__(self, vectors: np.ndarray):
        """`vectors` are rows of one shard.  A further component makes all of them equally
        long, so that the largest inner product is also the smallest distance."""
        squares = (vectors.astype(np.float64) ** 2).sum(1)
        scale = np.sqrt(squares.max(initial=0)) or 1.0
        rest = np.sqrt(np.maximum(0, 1 - squares / scale**2))
        self.order = np.random.default_rng(len(vectors)).permutation(len(vectors))
        self.points = np.column_stack([vectors / scale, rest]).astype(np.float32)[self.order]
        sizes = [len(vectors)]
        while sizes[-1] > 2 * _BATCH:
            sizes.append(sizes[-1] // LINKS)
        self.levels: list[np.ndarray] = []
        for size in reversed(sizes):
            self._add_level(size)

    def _add_level(self, size: int) -> None:
        links = np.full((size, LINKS), -1, dtype=np.int32)
        for start in range(0, size, _BATCH):
            new = np.arange(start, min(size, start + _BATCH))
            points = self.points[new]
            own = points @ points.T
            np.fill_diagonal(own, -np.inf)
            found, scores = np.broadcast_to(new, own.shape), own
            if start:
                entries = self._descend(points, BUILD_BEAM)
                others, near = self._walk(links, points, entries, BUILD_BEAM)
                found, scores = np.hstack([found, others]), np.hstack([scores, near])
            ids, near = _best(found, scores, BUILD_BEAM)
            self._link(links, new, *self._spread(ids, near))
        self.levels.append(links)

    def _spread(self, ids: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Up to half the links for each row: near ones, unless a chosen one is nearer to them."""
        chosen = np.full((len(ids), LINKS // 2), -1, dtype=np.int64)
        scores = np.full(chosen.shape, -np.inf, dtype=np.float32)
        count, rows = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        chosen_points = np.zeros((*chosen.shape, self.points.shape[1]), dtype=np.float32)
        for at in range(ids.shape[1]):
            candidate = self.points[ids[:, at]]
            to_chosen = np.einsum("bkd,bd->bk", chosen_points, candidate)
            nearer = ((to_chosen > near[:, at, None]) & (chosen >= 0)).any(1)
            take = rows[~nearer & (count < chosen.shape[1]) & np.isfinite(near[:, at])]
            chosen[take, count[take]], scores[take, count[take]] = ids[take, at], near[take, at]
            chosen_points[take, count[take]] = candidate[take]
            count[take] += 1
        return chosen, scores

    def _link(self, links: np.ndarray, new: np.ndarray, chosen: np.ndarray, scores: np.ndarray) -> None:
        """Link new nodes both ways; a node with too many links keeps the nearest."""
        real = chosen >= 0
        here, there = np.broadcast_to(new[:, None], chosen.shape)[real], chosen[real]
        touched = np.unique(np.concatenate([here, there]))
        old_here, old_at = np.nonzero(links[touched] >= 0)
        old = touched[old_here], links[touched][old_here, old_at]
        a, b = np.concatenate([here, there, old[0]]), np.concatenate([there, here, old[1]])
        near = np.concatenate([scores[real], scores[real], np.einsum("nd,nd->n", self.points[old[0]], self.points[old[1]])])
        pairs = np.unique(a.astype(np.int64) * len(self.points) + b, return_index=True)[1]
        a, b, near = a[pairs], b[pairs], near[pairs]
        order = np.lexsort((-near, a))
        a, b = a[order], b[order]
        place = np.arange(len(a)) - np.searchsorted(a, a)
        links[touched] = -1
        links[a[place < LINKS], place[place < LINKS]] = b[place < LINKS]

    def _descend(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Good places to enter the next level, found on the levels so far."""
        entries = np.zeros((len(queries), 1), dtype=np.int64)
        for links in self.levels:
            entries = self._walk(links, queries, entries, beam // 4)[0][:, :4]
        return entries

    def _walk(self, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Follow links from the entries, always from the nearest node not yet left, until
        none of the `beam` nearest is open.  All queries take their steps together."""
        rows = np.arange(len(queries))
        seen = np.zeros((len(queries), len(links) + 1), dtype=bool)
        seen[:, -1] = True  # stands for a missing link
        seen[rows[:, None], entries] = True
        best_ids = np.zeros((len(queries), beam), dtype=np.int64)
        best_near = np.full(best_ids.shape, -np.inf, dtype=np.float32)
        best_ids[:, : entries.shape[1]] = entries
        best_near[:, : entries.shape[1]] = np.einsum("bkd,bd->bk", self.points[entries], queries)
        kept_open = best_near
        while len(rows):
            # The nodes found in the next steps get places behind the nearest ones so far.
            places = ((0, 0), (0, _STEPS * LINKS))
            ids = np.pad(best_ids[rows], places)
            near = np.pad(best_near[rows], places, constant_values=-np.inf)
            open_near = np.pad(kept_open, places, constant_values=-np.inf)
            lines = np.arange(len(rows))
            for place in range(beam, near.shape[1], LINKS):
                at = open_near.argmax(1)
                score = open_near[lines, at]
                open_near[lines, at] = -np.inf
                going = np.isfinite(score) & (np.count_nonzero(near[:, :place] > score[:, None], axis=1) < beam)
                nodes = np.where(going[:, None], links[ids[lines, at]], -1)
                line, link = np.nonzero(~seen[rows[:, None], nodes])
                fresh, row = nodes[line, link], rows[line]
                seen[row, fresh] = True
                ids[line, place + link] = fresh
                scores = np.einsum("nd,nd->n", self.points[fresh], queries[row])
                near[line, place + link] = open_near[line, place + link] = scores
            best = np.argpartition(-near, beam - 1, axis=1)[:, :beam]
            best_ids[rows], best_near[rows] = np.take_along_axis(ids, best, 1), np.take_along_axis(near, best, 1)
            rows, kept_open = rows[going], np.take_along_axis(open_near, best, 1)[going]
        return _best(best_ids, best_near, beam)

    def search(self, queries: np.ndarray, beam: int = SEARCH_BEAM) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of up to `beam` near vectors for each query, and which are real."""
        longer = np.column_stack([queries, np.zeros(len(queries))])
        points = (longer / np.linalg.norm(longer, axis=1, keepdims=True)).astype(np.float32)
        entries = np.zeros((len(queries), 1), dtype=np.int64)
        for links in self.levels[:-1]:
            entries = self._walk(links, points, entries, 8)[0][:, :4]
        ids, near = self._walk(self.levels[-1], points, entries, beam)
        return self.order[ids], np.isfinite(near)


def _best(ids: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=1, kind="stable")[:, :most]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """`vec_id` and `vector` (doubles) of the rows that can be compared: not null, not all
    zero, and without null, infinite or undefined components."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda v: v != 0))


def build_graphs(vectors: DataFrame, copies: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """One row per shard: `size` (components of its vectors), `shard` and the pickled `graph`.

    `vectors` is as `usable_vectors` gives it.  Of equal vectors the `copies` smallest ids
    are kept with their common node.
    """
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    distinct = stored(
        vectors.withColumn("_place", F.row_number().over(by_id))
        .where(F.col("_place") <= copies)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .withColumn("size", F.size("vector")),
        "vectors",
    )
    shards = max(1, -(-distinct.count() // shard_vectors))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        matrix = np.stack(rows["vector"].to_list())
        index = VectorGraph(matrix), matrix, rows["ids"].to_list()
        return pd.DataFrame({"size": [matrix.shape[1]], "shard": [rows["shard"].iloc[0]], "graph": [pickle.dumps(index)]})

    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    return stored(dealt.groupBy("size", "shard").applyInPandas(build, "size int, shard int, graph binary"), "graphs")


def nearest(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The `k` vectors with the largest inner product for each query, as far as found.

    Both tables have `vec_id` and `embedding`; other columns are ignored.  A query's own id
    is no candidate.  Rows without a usable vector take no part, and vectors only meet
    vectors with as many components.  Returns `query_id`, `rank` (from 1), `vec_id` and the
    exact `score`, nearest first, ties by smaller `vec_id`.  Repeated ids count once each.
    """
    graphs = build_graphs(usable_vectors(vectors), k + 1)
    asked = usable_vectors(queries).dropDuplicates(["vec_id"]).withColumn("size", F.size("vector"))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    packed = (
        asked.groupBy("size", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    )
    # Every block of queries meets every shard once: that is the work, in even parts.
    work = (
        graphs.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        .join(packed, ["size", "block"])
        .select("graph", "queries")
        .repartition(blocks * max(1, graphs.count()))
    )
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        work.mapInPandas(lambda parts: _search_blocks(parts, k), "query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(place))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _search_blocks(parts: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    for part in parts:
        for graph, block in zip(part["graph"], part["queries"]):
            index, matrix, ids = pickle.loads(graph)
            own = np.array([q["vec_id"] for q in block])
            asked = np.stack([q["vector"] for q in block])
            for at in range(0, len(own), _BATCH):
                yield _ranked(index, matrix, ids, own[at : at + _BATCH], asked[at : at + _BATCH], k)


def _ranked(index: VectorGraph, matrix: np.ndarray, ids: list, own: np.ndarray, asked: np.ndarray, k: int) -> pd.DataFrame:
    """The shard's best `k` for each query, scored on the original vectors."""
    found, real = index.search(asked)
    rows = []
    for query, vector, nodes in zip(own.tolist(), asked, (f[r] for f, r in zip(found, real))):
        scores = matrix[nodes] @ vector
        best = np.argsort(-scores, kind="stable")[: k + 1]
        hits = [(-s, i) for s, n in zip(scores[best].tolist(), nodes[best]) for i in ids[n] if i != query]
        rows += [(query, i, -s) for s, i in sorted(hits)[:k]]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])
