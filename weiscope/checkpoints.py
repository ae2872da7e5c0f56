"""Cutting lineage in iterative jobs.

Checkpoints go to the folder the session names in `spark.checkpoint.dir`, which
on a cluster must be shared storage; the library never picks a folder itself.
"""

import uuid

from pyspark.sql import DataFrame


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize `df` to the session's checkpoint folder and return it with a
    short lineage, so later steps neither grow their plans nor recompute it after
    a lost executor."""
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """Like `checkpointed`, but as a Parquet table.  Spark then also forgets what it has inferred
    about the columns, which would grow without end when many rounds join and rename them."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
    path = f"{context.getCheckpointDir()}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
