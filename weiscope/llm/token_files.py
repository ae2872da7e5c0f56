"""Token ids of a corpus, stored as Parquet list columns in document order.

Each row holds a document's id, its number of tokens and its ids.  Ids are
dictionary-encoded (a vocabulary fits one dictionary page, so an id takes two bytes
or less) and document ids delta-encoded.  Row groups have a set size and the writer
adds page indexes, so a reader that wants a few documents or only the metadata skips
the other pages and columns.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weiscope.llm.word_ids import lowercase_table, small_slices

ROW_GROUP_BYTES = 32 * 1024 * 1024
PAGE_BYTES = 256 * 1024

_STORED = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"


def _list_column(parts: list[bytes]) -> pa.ListArray:
    sizes = np.fromiter((len(p) // 4 for p in parts), dtype=np.int64, count=len(parts))
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), dtype="<i4")))


def write_token_files(
    documents: DataFrame, path: str, tokenizer: str, end_id: int, row_group_bytes: int = ROW_GROUP_BYTES
) -> None:
    """Encode every text and write its ids, with `end_id` after each document, to `path`.

    `documents` needs `doc_id` and `text`; other columns are ignored.  Files follow
    ascending `doc_id` (nulls first; documents with the same id follow by text).  A
    null text counts as empty and gives `end_id` alone.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, start = lowercase_table(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for piece in small_slices(batch):
                ids = [i + end for i in table.ids([t or "" for t in piece.column(1).to_pylist()])]
                sizes = np.array([len(i) // 4 for i in ids], dtype=np.int64)
                starts = start + np.cumsum(sizes) - sizes
                start += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(starts), pa.array(sizes), _list_column(ids)],
                    ["doc_id", "part", "part_start", "n_tokens", "ids"],
                )

    ordered = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    (
        ordered.mapInArrow(encode, _STORED)
        .write.option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.block.size", str(row_group_bytes))
        .option("parquet.page.size", str(PAGE_BYTES))
        .option("parquet.enable.dictionary", "false")
        .option("parquet.enable.dictionary#ids.list.element", "true")
        .parquet(path)
    )


def with_starts(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Add `start`, the number of tokens in all documents before each row's document.

    `stored` is the table that `write_token_files` wrote, `rows` any table with its
    `part` and `part_start`.  Positions inside a file are stored with the ids, so only
    one total per file is gathered here.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = (
        stored.groupBy("part")
        .agg(F.sum("n_tokens").alias("total"))
        .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    )
    # One row per written file.
    return rows.join(F.broadcast(files), "part").withColumn("start", F.col("before") + F.col("part_start"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document's id, start, number of tokens and ids."""
    stored = spark.read.schema(_STORED).parquet(path)
    return with_starts(stored, stored).select("doc_id", "start", "n_tokens", "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(4)
        values, offsets = ids.values.to_numpy(), ids.offsets.to_numpy()
        crc = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:4], pa.array(crc, pa.int64())],
            ["doc_id", "part", "part_start", "n_tokens", "ids_crc32"],
        )


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Each document's id, start, number of tokens and the CRC-32 of its stored ids as
    little-endian 32-bit integers, read from the token files at `path`."""
    stored = spark.read.schema(_STORED).parquet(path)
    rows = stored.mapInArrow(_checksums, "doc_id long, part int, part_start long, n_tokens long, ids_crc32 long")
    return with_starts(rows, stored).select("doc_id", "start", "n_tokens", "ids_crc32")
