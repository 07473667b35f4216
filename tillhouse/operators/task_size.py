"""Scale a job's partition count with its input size to keep tasks from spilling."""

from pyspark.sql import DataFrame

from tillhouse.operators.frames import estimated_bytes, shuffle_partitions
from tillhouse.session import resolve_settings

# Sorts and aggregations hold a task's rows in memory, where they take about 15 times their Parquet size.
_SPLIT_SIZE = "16m"
_STORED_BYTES_PER_PARTITION = 4 * 2**20
# Cap the count because the optimizer assumes a table of unknown size is extremely large.
_MAX_PARTITIONS = 2000


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate the partitions needed for each to fit in memory, with the session's shuffle partitions as a minimum."""
    n_partitions = min(
        estimated_bytes(df) // _STORED_BYTES_PER_PARTITION, _MAX_PARTITIONS
    )
    return max(n_partitions, shuffle_partitions(df.sparkSession))


def task_settings(largest_df: DataFrame) -> dict[str, str]:
    """Return session settings for small input splits and shuffles sized for the job's largest table.

    Explicit session settings take precedence, and the initial partition count is never below the
    session's shuffle partition count. AQE coalesces partitions that turn out to be small.
    """
    defaults = {
        "spark.sql.files.maxPartitionBytes": _SPLIT_SIZE,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            estimate_partition_count(largest_df)
        ),
    }
    return resolve_settings(largest_df.sparkSession, defaults)
