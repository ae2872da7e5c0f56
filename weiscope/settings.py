"""Recommended session settings for a given input size.

weiscope never changes the session itself; callers pass these to their session
builder (or spark-submit) so that scan splits and shuffle partitions stay around
`partition_bytes` each and fit comfortably in executor memory.
"""

MIB = 1 << 20


def recommended_settings(input_bytes: int, partition_bytes: int = 128 * MIB, cores: int = 8) -> dict[str, str]:
    """Settings for jobs reading about `input_bytes` of Parquet.

    The full-table shuffles (de-duplication, graph edges, address features) move
    roughly as much data as they read, so the shuffle partition count is sized
    from the input; adaptive execution then coalesces the small shuffles of the
    aggregated jobs and splits skewed join partitions.
    """
    shuffle_partitions = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
