"""Rankings.

`top_k` is a global ordering plus a limit, which Spark plans as a bounded
TakeOrderedAndProject: each task keeps only its best k rows, so nothing close to
the whole input is ever sorted or moved to one place.  `top_k_per_group` ranks
inside groups with row_number; Spark inserts a partial per-group limit before
the shuffle, so at most k rows per group and task are exchanged.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, tie_keys: list[str], k: int) -> DataFrame:
    """The k rows with the largest `measure`, ties broken by `tie_keys` ascending."""
    return df.orderBy(F.col(measure).desc(), *[F.col(c).asc() for c in tie_keys]).limit(k)


def top_k_per_group(
    df: DataFrame,
    group_keys: list[str],
    measure: str,
    tie_keys: list[str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Within each group, number rows 1.. by `measure` descending then `tie_keys`
    ascending, and keep ranks 1 to k."""
    w = Window.partitionBy(*group_keys).orderBy(
        F.col(measure).desc(), *[F.col(c).asc() for c in tie_keys]
    )
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
