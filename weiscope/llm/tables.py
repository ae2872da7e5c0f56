"""Reading the corpus tables and storing intermediate results on shared storage."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table `name` of the folder, by any path that Spark can read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def new_shared_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the session's checkpoint folder, which all executors share.

    A purely local session without such a folder gets a temporary one; any other
    session must name it in `spark.checkpoint.dir`.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not (context.master == "local" or context.master.startswith("local[")):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="weiscope-"))
    return f"{context.getCheckpointDir()}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write `df` as Parquet to shared storage and return it as read back.

    The result has a short lineage, survives lost executors and always gives the
    same rows in the same partitions to whatever reads it.
    """
    path = new_shared_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
