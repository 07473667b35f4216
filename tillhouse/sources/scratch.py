"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files
from tillhouse.sources.parquet import write_table

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new empty folder under `spark.checkpoint.dir`, kept until the application ends."""
    root = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        root = tempfile.gettempdir()
    return files.make_temporary_folder(spark, root, f"tillhouse-{label}")


def materialize(df: DataFrame, label: str, compact: bool = False) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    This truncates the lineage and gives the optimizer accurate size statistics for join planning.
    See `write_table` for `compact`.
    """
    return write_table(
        df, f"{create_scratch_folder(df.sparkSession, label)}/rows", compact=compact
    )
