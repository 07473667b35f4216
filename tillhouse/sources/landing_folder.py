"""Read a folder of text files as rows of (file_name, line_no, line_text).

A file may be stored directly in the folder, or as the only file in a `file_name=<name>` partition
folder, as Spark writes when partitioning by name. Large files are split across tasks as usual.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.streams import rate_limit_options

_BLOCK_KEYS = ["file_name", "block_start"]


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    return text_df.selectExpr(
        f"{'string(file_name)' if 'file_name' in text_df.columns else file_name_expr} AS file_name",
        "_metadata.file_block_start AS block_start",
        "value AS line_text",
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Assign 1-based line numbers within each file. The input must come directly from the file scan.

    A task reads its file block sequentially, and in the same order on retry. A line's number is
    therefore its position in the block plus the line count of preceding blocks, which avoids sorting lines.
    """
    lines = lines.withColumn("_read_as", monotonically_increasing_id())
    cumulative_window = Window.partitionBy("file_name").orderBy("block_start")
    block_offsets = lines.groupBy(*_BLOCK_KEYS).agg(
        (F.sum(count("*")).over(cumulative_window) - F.max("_read_as")).alias("_shift")
    )
    return lookup_join(lines, block_offsets, _BLOCK_KEYS).selectExpr(
        "file_name", "_read_as + _shift AS line_no", "line_text"
    )


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files currently in the folder as numbered lines."""
    return number_lines(_with_file_metadata(spark.read.text(folder)))


def watch_landing_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files as they arrive. Pass each micro-batch through `number_lines`."""
    return _with_file_metadata(
        spark.readStream.load(folder, "text", **rate_limit_options(files_per_batch))
    )
