"""Read raw Parquet exports and write Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.frames import LazyTables, Tables
from tillhouse.schema import (
    FILE_DELIVERIES_SCHEMA,
    LANDED_LINES_SCHEMA,
    PROMOTIONS_SCHEMA,
    SALE_PRICES_SCHEMA,
    SALES_UPDATES_SCHEMA,
    STAR_TABLES,
)
from tillhouse.sources import files

PROMOTIONS_FILE = "raw_promotions.parquet"
# Spark output in a table directory: data files, partitions, markers, checksums and staging directories.
_TABLE_FILES_GLOB = "{part-*,*=*,_*,.*.crc,.spark-staging-*}"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def read_raw_star(spark: SparkSession, folder: str) -> Tables:
    """Lazily read the five star schema tables from `raw_<table>.parquet`, with all columns as strings."""
    return LazyTables(
        STAR_TABLES,
        lambda name: read_table(
            spark, f"{folder}/raw_{name}.parquet", STAR_TABLES[name].bronze_schema
        ),
    )


def read_sales_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Late and corrected sale lines, stored as `raw_sales_updates.parquet`."""
    return spark.read.schema(SALES_UPDATES_SCHEMA).parquet(
        f"{folder}/raw_sales_updates.parquet"
    )


def read_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of unparsed CSV files, stored as `raw_csv_lines.parquet`."""
    return spark.read.schema(LANDED_LINES_SCHEMA).parquet(
        f"{folder}/raw_csv_lines.parquet"
    )


def read_file_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The log of when each CSV file arrived, stored as `raw_file_deliveries.parquet`."""
    return read_table(
        spark, f"{folder}/raw_file_deliveries.parquet", FILE_DELIVERIES_SCHEMA
    )


def read_sale_prices(spark: SparkSession, folder: str) -> DataFrame:
    """What the tills charged per unit, stored as `raw_sale_prices.parquet`."""
    return read_table(spark, f"{folder}/raw_sale_prices.parquet", SALE_PRICES_SCHEMA)


def read_promotions(spark: SparkSession, folder: str) -> DataFrame:
    """The marketing calendar, stored as `raw_promotions.parquet`."""
    return read_table(spark, f"{folder}/{PROMOTIONS_FILE}", PROMOTIONS_SCHEMA)


def replacing(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raises `FileExistsError` if `path` contains non-table files."""
    if not files.all_names_match(rows.sparkSession, path, _TABLE_FILES_GLOB):
        raise FileExistsError(f"{path} holds files that are not part of a table")
    return rows.write.mode("overwrite")


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), compact: bool = False
) -> DataFrame:
    """Overwrite the table at `path` with `rows` and read it back from storage.

    `compact` enables zstd compression unless the session sets a codec. Use it only for the largest tables:
    Spark picks broadcast joins by file size, so a highly compressed lookup table could exhaust the heap.
    """
    codec = rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", None) or (
        "zstd" if compact else None
    )
    replacing(rows, path).partitionBy(*partition_by).parquet(path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
