"""File sources for Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def watch_parquet(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Return a streaming DataFrame over existing and new Parquet files in `folder`."""
    return spark.readStream.schema(schema).load(
        folder, "parquet", **rate_limit_options(max_files_per_trigger)
    )


def rate_limit_options(max_files_per_trigger: int | None) -> dict[str, int]:
    """Return reader options that spread a file backlog over multiple micro-batches."""
    return (
        {}
        if max_files_per_trigger is None
        else {"maxFilesPerTrigger": max_files_per_trigger}
    )
