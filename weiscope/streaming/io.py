"""Streaming sources, sinks and locations."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "_batch"


def stream_folder(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of `folder` (optionally only names matching
    `file_glob`), oldest first, with an explicit schema."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (`spark.checkpoint.dir`)."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for stream checkpoints")
    return root.rstrip("/")


def new_checkpoint_path(spark: SparkSession, name: str) -> str:
    """A fresh checkpoint folder for a stream run under the session's checkpoint folder."""
    return f"{checkpoint_root(spark)}/streams/{name}-{uuid.uuid4().hex[:12]}"


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into `<path>/_batch=<id>`, replacing only that
    partition, so replaying a batch is idempotent."""
    (
        df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL)
        .parquet(path)
    )


def ensure_batch_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty per-batch table at `path` unless something is there already,
    so that readers see an empty result before the first micro-batch."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_COL, T.LongType())])
    spark.createDataFrame([], full).write.mode("ignore").partitionBy(BATCH_COL).parquet(path)


def batch_writer(*targets: tuple[str, Callable[[DataFrame], DataFrame]]):
    """A foreachBatch function writing, for each (path, transform), the transform
    of the micro-batch into that path's batch partition."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for path, transform in targets:
                write_batch_partition(transform(batch), path, batch_id)
        finally:
            batch.unpersist()

    return write


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by `write_batch_partition`, with their batch id."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_COL, T.LongType())])
    return spark.read.schema(full).parquet(path)


def read_latest(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The newest row per key across micro-batches: the current state of an
    upsert log in which every batch wrote the rows it changed."""
    others = [c for c in schema.fieldNames() if c not in keys]
    newest = F.max(F.struct(F.col(BATCH_COL), *[F.col(c) for c in others])).alias("_row")
    return (
        read_batches(spark, path, schema)
        .groupBy(*keys)
        .agg(newest)
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])
    )


COMPACTED_BATCH = -1


def compact_batches(spark: SparkSession, source: str, target: str, schema: T.StructType, keys: list[str]) -> None:
    """Rebuild an upsert log into a fresh one holding only the newest row per key.

    For long-running totals: stop the stream, compact its output from `source`
    into a new folder `target`, and start the stream again with `target` as its
    output and the same checkpoint.  The running state lives in the checkpoint,
    so the next micro-batches simply add newer rows to `target`.  `source` is
    left as it is for the caller to retire.  The compacted rows get an id below all
    batches, so a stream that repeats its last batch replaces that batch only.
    """
    ensure_batch_table(spark, target, schema)
    write_batch_partition(read_latest(spark, source, schema, keys), target, COMPACTED_BATCH)
