"""The labelled sample that the quality models learn from."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weiscope.llm.text_stats import FEATURES, feature, text_counts

MAX_LABELLED = 20_000


def cut_points(values: np.ndarray, most: int) -> np.ndarray:
    """Up to `most` thresholds that divide the values evenly, each halfway between two of
    them, so that unseen values fall to the side they are nearer to."""
    distinct = np.unique(values)
    lower = np.unique(np.searchsorted(distinct, np.quantile(values, np.linspace(0, 1, most + 1)[:-1], method="lower")))
    lower = lower[lower < len(distinct) - 1]
    return (distinct[lower] + distinct[lower + 1]) / 2


def held_out() -> Column:
    """True for the documents that are kept for testing: a quarter, fixed by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def training_rows(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> DataFrame:
    """Text features and `quality` of at most `max_rows` labelled documents outside the test rows.

    The sample is fixed by a hash of the ids, so it is the same in every run.
    """
    known = labels.where(F.col("quality").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "quality")
    chosen = known.where(~held_out()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # At most `max_rows` rows of two numbers.
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
    counts = texts.select("doc_id", text_counts(F.col("text")).alias("counts")).select(
        "doc_id", *[feature(F.col("counts"), n).alias(n) for n in FEATURES]
    )
    return counts.join(F.broadcast(chosen), "doc_id").drop("doc_id")
