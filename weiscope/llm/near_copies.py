"""Groups of documents that share most of their word shingles.

Documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more are
linked, and linked documents form groups.  Candidates come from a chosen-path join: each
set of documents is split again and again by shingles that its members share, sampled by
minimum hashes, until the buckets are small enough to compare inside a task.  Every
bucket is split on two samples and the whole is run several times, so that a similar pair
is missed with a set small probability.  Buckets that stay large are near copies of one
another and are linked as a whole.  Candidate groups are then compared exactly, on the
full shingle sets; documents with equal sets are one node throughout.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weiscope.llm.tables import stored
from weiscope.llm.word_ids import small_slices
from weiscope.operators.graph import connected_components
from weiscope.operators.joins import sized_broadcast

SHINGLE_WORDS = 5
SIMILARITY = 0.8
MISSED_PAIRS = 0.0005  # highest share of pairs at exactly that similarity that may stay apart
SAMPLES = 64  # minimum hashes of each set
CHILDREN = 2  # samples that a bucket is split on
SMALL_BUCKET = 500
MAX_SPLITS = 5
LOOSER = 0.2  # candidates may look this much less similar by their samples
COMPARED = 500  # documents of a group that a task compares with as many others

_PLACE = np.uint64(0x9E3779B97F4A7C15) ** np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)
_MIXERS = np.random.default_rng(5).integers(0, 2**32, (2, SAMPLES), dtype=np.uint32) | np.uint32(1)


def shingles(text: str | None) -> np.ndarray:
    """Distinct 64-bit hashes of the five-word shingles, in order.  A shorter text is one shingle."""
    words = (text or "").encode().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(SHINGLE_WORDS, len(words))
    n = len(words) - width + 1
    return np.unique(sum((hashes[i : i + n] * _PLACE[i] for i in range(width)), np.zeros(n, np.uint64)))


def _samples(hashes: np.ndarray) -> np.ndarray:
    """The smallest of the set's hashes under each of several orders."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(short), 4096):
        least = np.minimum(least, ((short[at : at + 4096, None] ^ _MIXERS[0]) * _MIXERS[1]).min(0))
    return least


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in small_slices(whole)):
        sets = [shingles(t) for t in batch.column(1).to_pylist()]
        samples = np.concatenate([_samples(s) for s in sets]) if sets else np.zeros(0, np.uint32)
        keys = pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())
        lists = pa.FixedSizeListArray.from_arrays(pa.array(samples.view(np.int32)), SAMPLES).cast(pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column(0), keys, lists], ["doc_id", "key", "samples"])


def _whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Batches sorted by `column`, cut anew so that rows with equal values stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column).to_numpy()
        last = int(np.searchsorted(values, values[-1]))
        if held and (last or held[-1].column(column)[0].as_py() != values[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each of n rows is connected to by the pairs a, b."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        lower = root.copy()
        np.minimum.at(lower, a, least)
        np.minimum.at(lower, b, least)
        np.minimum.at(lower, root[a], least)
        np.minimum.at(lower, root[b], least)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the likely pairs of every bucket to the first document they are connected to."""
    for part in _whole_groups(batches, "path"):
        path, node = part["path"].to_numpy(), part["node"].to_numpy()
        samples = part["samples"].combine_chunks().flatten().to_numpy().reshape(-1, SAMPLES)
        pairs = [(np.zeros(0, np.int64), 0)]
        for distance in range(1, len(path)):
            same = np.flatnonzero(path[distance:] == path[:-distance])
            if not len(same):
                break
            alike = (samples[same] == samples[same + distance]).mean(1) >= SIMILARITY - LOOSER
            pairs.append((same[alike], distance))
        a = np.concatenate([i for i, _ in pairs])
        b = np.concatenate([i + d for i, d in pairs])
        root = _roots(len(path), a, b)
        linked = root != np.arange(len(path))
        yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], ["a", "b"])


def candidate_links(sets: DataFrame) -> DataFrame:
    """Links `a`, `b` that connect all likely similar pairs of `sets` (`node`, `samples`)."""
    missed = (1 - SIMILARITY) ** 2
    for _ in range(50):  # share of pairs that a run of any depth misses
        missed = (1 - SIMILARITY * (1 - missed)) ** CHILDREN
    runs = math.ceil(math.log(MISSED_PAIRS) / math.log(missed))
    buckets = sets.select("node", "samples", F.explode(F.array(*[F.lit(r).cast("long") for r in range(runs)])).alias("path"))
    links = []
    for depth in range(1, MAX_SPLITS + 1):
        places = [F.pmod(F.xxhash64("path", F.lit(c)), F.lit(SAMPLES)).cast("int") for c in range(CHILDREN)]
        children = F.array(*[F.xxhash64("path", p, F.get("samples", p)) for p in places])
        split = buckets.select("node", "samples", F.explode(F.array_distinct(children)).alias("path"))
        large = stored(split.groupBy("path").agg(F.count("*").alias("n")).where(F.col("n") > SMALL_BUCKET), "large").select("path")
        small = split.join(sized_broadcast(large), "path", "left_anti").repartition("path").sortWithinPartitions("path")
        links.append(stored(small.mapInArrow(_bucket_links, "a long, b long"), "links"))
        if large.isEmpty():
            break
        buckets = stored(split.join(sized_broadcast(large), "path", "left_semi"), "buckets")
    else:
        first = buckets.groupBy("path").agg(F.min("node").alias("b"))
        links.append(buckets.join(sized_broadcast(first), "path").select(F.col("node").alias("a"), "b").where("a <> b"))
    together = links[0]
    for more in links[1:]:
        together = together.unionByName(more)
    return together.distinct()


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact links inside each task's group: every document's number of linked ones, copies
    included, and the first document it is connected to."""
    for part in _whole_groups(batches, "task"):
        task = part["task"].to_numpy()
        starts = np.flatnonzero(np.r_[True, task[1:] != task[:-1]])
        out: list[tuple[np.ndarray, ...]] = []
        for start, end in zip(starts, [*starts[1:], len(task)]):
            group = part.slice(start, end - start)
            sets = [shingles(t) for t in group["text"].to_pylist()]
            own = [xxhash.xxh3_128_digest(s.tobytes()) == k for s, k in zip(sets, group["key"].to_pylist())]
            node = group["node"].to_numpy()
            rows = _first_rows(node, own)
            linked = _similar([sets[i] for i in rows])
            side = group["side"].to_numpy()[rows]
            if side.any():
                linked &= side[:, None] != side[None, :]
            a, b = np.nonzero(np.triu(linked))
            out.append((node[rows], node[rows][_roots(len(rows), a, b)], linked @ group["copies"].to_numpy()[rows]))
        columns = [pa.array(np.concatenate(c)) for c in zip(*out)]
        yield pa.RecordBatch.from_arrays(columns, ["node", "root", "links"])


def _first_rows(node: np.ndarray, own: list[bool]) -> np.ndarray:
    """The first row of each node, without rows that only share the id of its document."""
    real = np.flatnonzero(own)
    return real[np.unique(node[real], return_index=True)[1]]


def _similar(sets: list[np.ndarray]) -> np.ndarray:
    """Which pairs of different sets reach the similarity."""
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = found[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for at in range(0, int(column.max(initial=-1)) + 1, 4096):
        here = slice(*np.searchsorted(column, [at, at + 4096]))
        holds = np.zeros((len(sets), 4096), dtype=np.float32)
        holds[row[here], column[here] - at] = 1
        common += holds @ holds.T
    linked = common >= SIMILARITY * (sizes[:, None] + sizes[None, :] - common.astype(np.float64)) - 1e-9
    np.fill_diagonal(linked, False)
    return linked


def near_copies(documents: DataFrame) -> DataFrame:
    """The group of every document and how many others it is linked to.

    `documents` needs `doc_id` and `text`; other columns are ignored.  Returns one row per
    input row: `doc_id`, `class_id` (the smallest `doc_id` of its group) and `n_links`.
    Words are divided by ASCII white space.  Texts of fewer than five words have their whole
    text as the only shingle; null, empty and blank texts are copies of each other.  Each
    row counts, so rows that repeat a document are linked.
    """
    light = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = stored(light.mapInArrow(_describe, "doc_id long, key binary, samples array<int>"), "samples")
    sets = stored(
        rows.groupBy("key")
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"), F.first("samples").alias("samples"))
        .withColumn("node", F.monotonically_increasing_id()),
        "sets",
    )
    links = stored(candidate_links(sets.select("node", "samples")), "candidates")
    ends = links.select(F.col("a").alias("address")).unionByName(links.select(F.col("b").alias("address")))
    groups = stored(connected_components(links, ends), "groups")
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / COMPARED).alias("blocks"))
    members = stored(
        sets.drop("samples").join(groups.join(sizes, "component"), F.col("node") == F.col("address")).drop("address"), "members"
    )
    # A large group is compared block by block; each task gets two of its blocks.
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    tasks = (
        members.withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            "node", "key", "copies", "first_id",
            F.xxhash64("component", low, high).alias("task"),
            ((F.col("block") == high) & (low != high)).alias("side"),
        )
    )
    compared = stored(
        light.join(sized_broadcast(tasks), F.col("doc_id").eqNullSafe(F.col("first_id")))
        .select("task", "side", "node", "key", "copies", "text")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(_compare, "node long, root long, links long"),
        "compared",
    )
    if members.where("blocks > 1").isEmpty():
        classes = compared
    else:
        joined = connected_components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")), compared.select(F.col("node").alias("address")))
        counts = compared.groupBy("node").agg(F.sum("links").alias("links"))
        classes = counts.join(joined, F.col("node") == F.col("address")).withColumnRenamed("component", "root")
    known = (
        sets.drop("samples")
        .join(classes.select("node", "root", "links"), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
    )
    named = known.groupBy("root").agg(F.min("first_id").alias("class_id"))
    return rows.select("doc_id", "key").join(known.join(named, "root").select("key", "class_id", "n_links"), "key").drop("key")
