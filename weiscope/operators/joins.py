"""Join helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lookup tables up to this many rows and bytes are shipped to every task instead of
# shuffling the large side.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 128 * 2**20
_ROW_BYTES = 32


def _bytes(name: str, kind: T.DataType) -> Column:
    """About how much memory a value takes; nested ones are measured by their text."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(name), F.lit(0))
    if isinstance(kind, (T.ArrayType, T.MapType, T.StructType)):
        return F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
    return F.lit(16 if isinstance(kind, T.DecimalType) else 8)


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when `df` has at most `max_rows` rows that take at most about `max_bytes` bytes.

    Reads no more than `max_rows + 1` rows, a cheap action on a lookup table.
    """
    named = df.limit(max_rows + 1).toDF(*[f"c{i}" for i in range(len(df.columns))])
    width = sum((_bytes(f.name, f.dataType) for f in named.schema.fields), F.lit(_ROW_BYTES))
    found = named.agg(F.count(F.lit(1)).alias("rows"), F.sum(width.cast("long")).alias("bytes")).first()
    return found["rows"] <= max_rows and (found["bytes"] or 0) <= max_bytes


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark a lookup table for broadcast only after checking its size.

    Above the bounds the table is returned unmarked, and Spark plans a shuffle join, or
    adaptive execution switches to a broadcast if the shuffled side turns out small.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df


SALTS = 8


def join_spread(many: DataFrame, one: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Inner join of `many` with `one`, which has a single row per `key`.

    The rows of a busy key are dealt to several tasks by a hash of `spread_by`, and the
    single row is copied to each of them.
    """
    dealt = many.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)))
    copies = one.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    return dealt.join(copies, [key, "_salt"]).drop("_salt")
