"""Evening out shards by moving as few bytes as possible.

The present shards are summed up in blocks, hash ranges of document ids, so that the plan
works on a table whose size depends on the number of shards only.  A minimum-cost flow
from the present shard sizes to the new capacities says how many bytes go from where to
where; blocks are then chosen to fill each transfer, and only the shards that give or
take blocks are written anew.  A block of more bytes than a file is numbered in parts, so
what a task sorts doesn't grow with the shards.
"""

import heapq
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weiscope.llm.tables import new_shared_path, stored
from weiscope.operators.joins import sized_broadcast

BLOCKS = 2048  # per present shard
FILE_BYTES = 32 * 1024 * 1024


def cheapest_flow(supply: list[int], capacity: list[int], cost: np.ndarray) -> np.ndarray:
    """Amounts to send from each supply to each capacity at the lowest total cost.

    `cost[i, j]` is the cost of a unit from i to j, not negative; the capacities must hold
    the supplies.  Sends along the cheapest open path until nothing is left, with prices
    on the nodes that keep every remaining path cost positive.
    """
    m, n = len(supply), len(capacity)
    flow, left, room = np.zeros((m, n), dtype=np.int64), list(supply), list(capacity)
    price = np.zeros(m + n)
    while any(left):
        distance, before = np.full(m + n, np.inf), {}
        queue = [(0.0, i) for i in range(m) if left[i]]
        distance[[i for _, i in queue]] = 0
        while queue:
            far, node = heapq.heappop(queue)
            if far > distance[node]:
                continue
            if node < m:
                steps = [(m + j, cost[node, j]) for j in range(n)]
            else:
                steps = [(i, -cost[i, node - m]) for i in range(m) if flow[i, node - m]]
            for target, length in steps:
                reached = far + max(0.0, length + price[node] - price[target])
                if reached < distance[target] - 1e-9:
                    distance[target], before[target] = reached, node
                    heapq.heappush(queue, (reached, target))
        price += np.where(np.isfinite(distance), distance, 0)
        end = min((m + j for j in range(n) if room[j]), key=lambda t: price[t] if np.isfinite(distance[t]) else np.inf)
        path = [end]
        while path[-1] in before:
            path.append(before[path[-1]])
        path.reverse()
        back = [flow[b, a - m] for a, b in zip(path, path[1:]) if a >= m]
        amount = int(min([left[path[0]], room[end - m], *back]))
        for a, b in zip(path, path[1:]):
            if a < m:
                flow[a, b - m] += amount
            else:
                flow[b, a - m] -= amount
        left[path[0]] -= amount
        room[end - m] -= amount
    return flow


@dataclass
class Block:
    shard: int  # where it is now
    block: int
    size: int
    rows: int
    target: int = -1
    file: int = 0  # unique over all shards
    first_slot: int = 0  # rows of the target shard in files before this one


def choose_blocks(blocks: list[Block], flow: np.ndarray) -> None:
    """Give every block a target so that each transfer comes as close to `flow` as blocks allow."""
    open_ = flow.astype(float)
    loads = np.zeros(flow.shape[1])
    for b in sorted(blocks, key=lambda b: (-b.size, b.shard, b.block)):
        b.target = int(open_[b.shard].argmax())
        open_[b.shard, b.target] -= b.size
        loads[b.target] += b.size
    # What whole blocks leave uneven is mended by moving small ones from the fullest shard.
    aim = flow.sum(axis=0)
    for _ in range(20 * len(loads)):
        full, short = int((loads - aim).argmax()), int((loads - aim).argmin())
        gap = (loads - aim)[full] - (loads - aim)[short]
        fitting = [b for b in blocks if b.target == full and b.size < gap]
        if not fitting:
            break
        b = min(fitting, key=lambda b: abs(b.size - gap / 2))
        b.target = short
        loads[full] -= b.size
        loads[short] += b.size


def lay_out_files(blocks: list[Block], file_bytes: int) -> None:
    """Number the files of every shard and the rows before each of them."""
    by_target = defaultdict(list)
    for b in sorted(blocks, key=lambda b: (b.target, b.shard, b.block)):
        by_target[b.target].append(b)
    file = -1
    for own in by_target.values():
        filled, rows, first = file_bytes, 0, 0
        for b in own:
            if filled >= file_bytes:
                file, filled, first = file + 1, 0, rows
            b.file, b.first_slot = file, first
            filled += b.size
            rows += b.rows


def plan_shards(documents: DataFrame, shard: Column, size: Column, n_shards: int, file_bytes: int = FILE_BYTES) -> list[Block]:
    """Decide for every block of every present shard where it goes.

    Gathers one row per block: at most `BLOCKS` for each present shard.
    """
    sums = (
        documents.groupBy(shard.alias("shard"), _block().alias("block"))
        .agg(F.sum(size).alias("size"), F.count("*").alias("rows"))
        .collect()
    )
    blocks = [Block(r.shard, r.block, r.size, r["rows"]) for r in sums]
    present = 1 + max((b.shard for b in blocks), default=0)
    held = [sum(b.size for b in blocks if b.shard == s) for s in range(present)]
    capacity = [sum(held) * (j + 1) // n_shards - sum(held) * j // n_shards for j in range(n_shards)]
    moved = 1.0 - np.eye(present, n_shards)  # bytes that stay cost nothing
    choose_blocks(blocks, cheapest_flow(held, capacity, moved))
    lay_out_files(blocks, file_bytes)
    return blocks


def _block() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).cast("int")


def _number_rows(placed: DataFrame) -> DataFrame:
    """Add `slot`: rows count from `_first` in every `_file`, part by part.

    Each part is numbered by a task of its own, after the rows of the parts before it.
    """
    earlier = Window.partitionBy("_file").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("_file", "_part")
        .agg(F.count("*").alias("_rows"))
        .select("_file", "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_earlier"))
    )
    place = Window.partitionBy("_file", "_part").orderBy("doc_id", "_size")
    return placed.join(sized_broadcast(stored(starts, "part-starts")), ["_file", "_part"]).withColumn(
        "slot", F.col("_first") + F.col("_earlier") + F.row_number().over(place) - 1
    )


def reshard(documents: DataFrame, present: Column, n_shards: int, size: Column, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Spread documents evenly over `n_shards` and write the shards that change.

    `present` is each row's shard today, from 0, and `size` its bytes.  Returns all rows
    and columns of `documents` with `shard` and `slot`, the row's place in its shard,
    gapless from 0; existing columns of these names are replaced.  Shards are even to
    within a few rows.  Rows that repeat an id stay together; null ids count as one id.
    An empty table gives an empty result.
    """
    spark = documents.sparkSession
    rows = documents.withColumns({"_present": present, "_size": size}).drop("shard", "slot")
    blocks = plan_shards(rows, F.col("_present"), F.col("_size"), n_shards, file_bytes)
    changed = {s for b in blocks if b.target != b.shard for s in (b.target, b.shard)}
    plan = spark.createDataFrame(
        [(b.shard, b.block, b.target, b.file, b.first_slot, b.size // file_bytes + 1) for b in blocks],
        "_present int, _block int, shard int, _file int, _first long, _parts long",
    )
    # The plan has at most BLOCKS rows for each present shard.
    placed = (
        rows.withColumn("_block", _block())
        .join(F.broadcast(plan), ["_present", "_block"])
        .withColumn("_part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.col("_parts")))
    )
    placed = _number_rows(placed).drop("_present", "_block", "_size", "_file", "_first", "_parts", "_part", "_earlier")
    written = _write_shards(placed.where(F.col("shard").isin(changed)), new_shared_path(spark, "shards")) if changed else None
    if changed >= set(range(n_shards)):
        return written
    kept = placed.where(~F.col("shard").isin(changed))
    return kept if written is None else written.unionByName(kept)


def _write_shards(placed: DataFrame, path: str) -> DataFrame:
    """Write one folder per shard and read them back."""
    placed.write.partitionBy("shard").parquet(path)
    return placed.sparkSession.read.schema(placed.schema).parquet(path).select(placed.columns)
