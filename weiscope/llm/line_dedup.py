"""Keeping one copy of the lines that many documents share.

Lines are compared by a key: the line without white space at its ends, in lower case.
One aggregation over line hashes finds the keys that are found in many documents and the
document that keeps them.  Only these keys are indexed: hash ranges (shards) each get a
minimal perfect hash into compact arrays of fingerprints and keepers, and each document
probes the arrays for its own lines, so no line is ever joined.  If the arrays
outgrow what every task can hold, the hits are found by a join on the hashes instead.
"""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weiscope.llm.perfect_hash import PerfectHash
from weiscope.llm.tables import stored

MIN_CHARS = 40
MIN_DOCUMENTS = 5
MAX_PROBED_LINES = 8_000_000  # about 150 MB of arrays in every task
SHARD_LINES = 500_000
SLICE = 500  # documents

_SPACE = " \t\n\x0b\x0c\r"
_NO_ID = -(2**63)  # stands for a null id: smaller than every other
_NOT_SHARED = 2**63 - 1


def _line_hashes(lines: list[str], min_chars: int) -> list[int | None]:
    """A 128-bit hash of each line's key; none for keys that are too short."""
    keys = (line.strip(_SPACE) for line in lines)
    return [xxhash.xxh3_128_intdigest(k.encode().lower()) if len(k) >= min_chars else None for k in keys]


def _halves(hashes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(b"".join(h.to_bytes(16, "little") for h in hashes), dtype="<u8").reshape(-1, 2)
    return both[:, 0], both[:, 1]


def _hashed_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Hash, fingerprint and `doc_id` of each distinct line key of each document."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, SLICE) for b in batches for at in range(0, b.num_rows, SLICE)):
            found, owners = [], []
            for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                own = set(_line_hashes((text or "").split("\n"), min_chars)) - {None}
                found.extend(own)
                owners.extend([doc] * len(own))
            key, fingerprint = _halves(found)
            columns = [pa.array(key.view("<i8")), pa.array(fingerprint.view("<i8")), pa.array(owners, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "fingerprint", "doc_id"])

    return documents.mapInArrow(hashes, "key long, fingerprint long, doc_id long")


def shared_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Hash, fingerprint and keeper (the largest `doc_id`) of each line key of at least
    `min_chars` characters that is found in at least `min_documents` rows."""
    return (
        _hashed_lines(_light(documents), min_chars)
        .groupBy("key", "fingerprint")
        .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .drop("documents")
    )


def _id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))


def _light(documents: DataFrame) -> DataFrame:
    return documents.select(_id().alias("doc_id"), "text")


def _index_shard(lines: pd.DataFrame) -> pd.DataFrame:
    """The arrays of one hash range: fingerprints and keepers in the order of the hash.

    Lines that share the first half of their hash go to further layers."""
    layers = []
    while len(lines):
        first = ~lines["key"].duplicated()
        own, lines = lines[first], lines[~first]
        keys = own["key"].to_numpy().view(np.uint64)
        hashed = PerfectHash(keys)
        order = np.argsort(hashed.numbers(keys))
        layers.append((hashed, own["fingerprint"].to_numpy()[order], own["keeper"].to_numpy()[order]))
    return pd.DataFrame({"arrays": [pickle.dumps(layers)]})


def _build_index(lines: DataFrame, count: int) -> list[list]:
    """The arrays of each hash range, built by one task each."""
    shards = max(1, -(-count // SHARD_LINES))
    shard = F.pmod("key", F.lit(shards))
    return [pickle.loads(r.arrays) for r in lines.groupBy(shard.alias("shard")).applyInPandas(_index_shard, "arrays binary").collect()]


def _keepers(index: list[list], hashes: list[int]) -> np.ndarray:
    """Keeper of each hashed line; the largest number for lines that are not indexed."""
    key, fingerprint = _halves(hashes)
    fingerprint, keepers = fingerprint.view(np.int64), np.full(len(key), _NOT_SHARED)
    for layers in index:
        for hashed, fingerprints, kept_by in layers:
            at = hashed.numbers(key)
            hit = (at >= 0) & (fingerprints[at] == fingerprint)
            keepers[hit] = kept_by[at[hit]]
    return keepers


_OUT = "text string, n_lines long, n_dropped long"


def _without(split: list[list[str]], dropped: list[list[bool]]) -> pa.Array:
    """Texts without the dropped lines, with their counts of lines."""
    texts = ["\n".join(line for line, d in zip(lines, own) if not d) for lines, own in zip(split, dropped)]
    counts = [pa.array([len(x) for x in split], pa.int64()), pa.array([sum(x) for x in dropped], pa.int64())]
    return pa.StructArray.from_arrays([pa.array(texts, pa.string()), *counts], ["text", "n_lines", "n_dropped"])


def _in_slices(drop: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """Apply `drop` to a few documents at a time, which bounds the memory for their lines."""
    parts = [drop(*[c.slice(at, SLICE) for c in columns]) for at in range(0, len(columns[0]), SLICE)]
    return pa.concat_arrays(parts) if parts else drop(*columns)


def _by_index(spark: SparkSession, lines: DataFrame, count: int, min_chars: int) -> Column:
    """Probe arrays that every task holds; the caller has checked their size."""
    shared = spark.sparkContext.broadcast(_build_index(lines, count))

    def drop(ids: pa.Array, texts: pa.Array) -> pa.Array:
        split = [(t or "").split("\n") for t in texts.to_pylist()]
        hashes = [_line_hashes(own, min_chars) for own in split]
        keepers = iter(_keepers(shared.value, [h for own in hashes for h in own if h is not None]).tolist())
        kept_by = [[None if h is None else next(keepers) for h in own] for own in hashes]
        return _without(split, [[k not in (None, _NOT_SHARED, doc) for k in own] for doc, own in zip(ids.to_pylist(), kept_by)])

    @F.arrow_udf(_OUT)
    def probe(ids: pa.Array, texts: pa.Array) -> pa.Array:
        return _in_slices(drop, ids, texts)

    return probe(_id(), F.col("text"))


def _marked_by_join(documents: DataFrame, lines: DataFrame, min_chars: int) -> DataFrame:
    """Add `_dropped`, the hashes of each document's lines to drop, for any number of shared lines."""
    dropped = (
        _hashed_lines(_light(documents), min_chars)
        .join(lines, ["key", "fingerprint"])
        .where("doc_id <> keeper")
        .groupBy(F.col("doc_id").alias("_owner"))
        .agg(F.collect_set(F.struct("key", "fingerprint")).alias("_dropped"))
    )
    return documents.join(dropped, _id() == F.col("_owner"), "left").drop("_owner")


def _by_marks(min_chars: int) -> Column:
    def drop(texts: pa.Array, marks: pa.Array) -> pa.Array:
        split = [(t or "").split("\n") for t in texts.to_pylist()]
        gone = [{(m["key"], m["fingerprint"]) for m in own or ()} for own in marks.to_pylist()]
        halves = lambda h: tuple(int(x.view(np.int64)[0]) for x in _halves([h]))
        hashes = [[h and halves(h) for h in _line_hashes(own, min_chars)] for own in split]
        return _without(split, [[h in own for h in lines] for own, lines in zip(gone, hashes)])

    @F.arrow_udf(_OUT)
    def match(texts: pa.Array, marks: pa.Array) -> pa.Array:
        return _in_slices(drop, texts, marks)

    return match("text", "_dropped")


def drop_shared_lines(
    documents: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    max_probed_lines: int = MAX_PROBED_LINES,
    with_counts: bool = True,
) -> DataFrame:
    """Drop shared lines from every document but the one with the largest `doc_id`.

    `documents` needs `doc_id` and `text`.  Returns all rows and columns with the new `text`,
    `n_lines` (before dropping) and `n_dropped`; existing columns of these names are
    replaced, or left alone if `with_counts` is false.  A null or empty text is one empty line and comes back empty.  Each row counts
    as a document of its own; rows that repeat the largest id all keep the line, and a
    null id is smaller than any other.
    """
    lines = stored(shared_lines(documents, min_chars, min_documents), "shared-lines")
    count = lines.count()
    if count <= max_probed_lines:
        rows = documents.withColumn("_new", _by_index(documents.sparkSession, lines, count, min_chars))
    else:
        rows = _marked_by_join(documents, lines, min_chars).withColumn("_new", _by_marks(min_chars)).drop("_dropped")
    changed = ("text", "n_lines", "n_dropped") if with_counts else ("text",)
    return rows.withColumns({c: F.col("_new")[c] for c in changed}).drop("_new")
