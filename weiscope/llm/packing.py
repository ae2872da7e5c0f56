"""Packing documents into token sequences of a fixed length.

Texts are encoded and cut into pieces no longer than a sequence.  Whole sequences are
done at once; the other pieces are packed hierarchically: each task packs its share by
best fit and emits the sequences that are nearly full, and the underfull rest is merged
into fewer, larger shares and packed again as items.  Rounds end when one share holds
what is left or when merging no longer saves sequences.
"""

import functools
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weiscope.llm.tables import stored
from weiscope.llm.word_ids import byte_pair_encoder, small_slices

NEARLY_FULL = 0.995
SHARE = 50_000  # bins that one task packs at a time

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def document_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int, keep_ids: bool = False) -> DataFrame:
    """Encode every text, add `end_id`, and cut what is longer than `capacity`.

    `documents` needs `doc_id` and `text`; other columns are ignored.  A null text
    counts as empty and gives `end_id` alone.  All pieces of a cut document but the
    first have `capacity` tokens.  Returns `doc_id`, `piece` (from 0), `start` (the
    document's tokens before it), `length`, the CRC-32 of its ids and, with
    `keep_ids`, the ids as little-endian 32-bit integers.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pair_encoder(tokenizer)
        for batch in batches:
            for part in small_slices(batch):
                rows = []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = encode(text or "") + end
                    size = len(ids) // 4
                    first = size % capacity or capacity
                    for n, stop in enumerate(range(first, size + 1, capacity)):
                        start = max(0, stop - capacity) if n else 0
                        piece = ids[4 * start : 4 * stop]
                        rows.append((doc, n, start, stop - start, zlib.crc32(piece), piece))
                columns = list(zip(*rows))[: 6 if keep_ids else 5]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names[: len(columns)])

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    light = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return light.mapInArrow(cut, _PIECES + (", ids binary" if keep_ids else ""))


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Positions of `sizes` by bin: largest first, each into the fullest bin that takes it."""
    by_room: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    rooms: list[int] = []  # the rooms that some bin has, in order
    bins: list[list[int]] = []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            target = by_room[room].pop()
            if not by_room[room]:
                rooms.pop(at)
        else:
            room, target = capacity, []
            bins.append(target)
        target.append(item)
        left = room - size
        if left:
            if not by_room[left]:
                insort(rooms, left)
            by_room[left].append(target)
    return bins


def _merged(members: pa.ListArray, bins: list[list[int]]) -> pa.ListArray:
    """One list of members per bin, each member with its offset in the bin."""
    offsets = members.offsets.to_numpy().astype(np.int64)
    order = np.array([item for b in bins for item in b], dtype=np.int64)
    counts = (offsets[1:] - offsets[:-1])[order]
    flat = np.arange(counts.sum()) + np.repeat(offsets[:-1][order] - np.cumsum(counts) + counts, counts)
    moved = members.values.take(pa.array(flat))
    sizes = moved.field("length").to_numpy()
    item_ends = np.cumsum(counts)
    bin_ends = item_ends[np.cumsum([len(b) for b in bins]) - 1]
    starts = np.concatenate([[0], bin_ends[:-1]])
    before = np.cumsum(sizes) - sizes
    offset = before - np.repeat(before[starts], bin_ends - starts)
    placed = pa.StructArray.from_arrays([pa.array(offset), moved.field("length"), moved.field("row")], ["offset", "length", "row"])
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], bin_ends]).astype(np.int32)), placed)


def _pack_shares(items: DataFrame, capacity: int, share: int) -> DataFrame:
    """Pack the rows of each task, at most `share` at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= share:
                yield from packed(waiting)
                waiting, rows = [], 0
        if rows:
            yield from packed(waiting)

    def packed(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
        sizes = table.column("size").to_numpy()
        bins = best_fit(sizes, capacity)
        totals = [int(sizes[b].sum()) for b in bins]
        merged = pa.RecordBatch.from_arrays([_merged(table.column("members"), bins), pa.array(totals, pa.int32())], ["members", "size"])
        yield from (merged.slice(at, 5_000) for at in range(0, len(bins), 5_000))

    return items.mapInArrow(run, items.schema)


def pack(pieces: DataFrame, capacity: int, nearly_full: float = NEARLY_FULL, share: int = SHARE) -> DataFrame:
    """Add `sequence_id` and `offset` to rows whose `length` is from 1 to `capacity`.

    Every row gets a place, repeated rows too; the rows of a sequence follow each other
    without gaps from offset 0.  Existing columns named `sequence_id` or `offset` are
    replaced.  A null length or one outside the range raises an error.
    """
    row = F.struct(*[c for c in pieces.columns if c not in ("sequence_id", "offset")])
    size = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(
        F.raise_error(F.lit(f"a length is not from 1 to {capacity}"))
    )
    member = F.struct(F.lit(0).cast("long").alias("offset"), size.cast("long").alias("length"), row.alias("row"))
    items = stored(pieces.select(F.array(member).alias("members"), size.cast("int").alias("size")), "items")
    done = [items.where(F.col("size") == capacity)]
    rest = items.where(F.col("size") < capacity)
    count = rest.count()
    while count:
        shares = -(-count // share)
        packed = stored(_pack_shares(rest.repartition(shares), capacity, share), "bins")
        underfull = packed.where(F.col("size") < nearly_full * capacity)
        left = underfull.count()
        if shares == 1 or left > 0.99 * count:
            done.append(packed)
            break
        done.append(packed.where(F.col("size") >= nearly_full * capacity))
        rest, count = underfull, left
    sequences = functools.reduce(DataFrame.unionByName, done)
    return (
        sequences.withColumn("sequence_id", F.monotonically_increasing_id())
        .select("sequence_id", F.explode("members").alias("member"))
        .select("member.row.*", "sequence_id", "member.offset")
    )
