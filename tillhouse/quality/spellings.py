"""Reports on date and number formats in the exports. Each distinct raw value is parsed only once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import DataType, DoubleType, NumericType

from tillhouse.functions.parsing import (
    extract_number,
    has_non_numeric_characters,
    is_year_first,
    parse_date,
    safe_cast,
)
from tillhouse.operators.frames import Tables, union_labelled
from tillhouse.schema import DATE, INTEGER, STAR_TABLES, TEXT

_TYPED_COLUMNS = [
    (table.name, column, data_type)
    for table in STAR_TABLES.values()
    for column, data_type in table.columns.items()
    if data_type != TEXT
]


def _count_raw_values(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(col(column).alias("raw_value")).agg(count("*").alias("n_rows"))


def _classify_parse_outcome(raw_value: Column, data_type: DataType) -> Column:
    if data_type == DATE:
        parsed_value = parse_date(raw_value)
        format_label = when(is_year_first(raw_value), "year_first").otherwise(
            "day_first"
        )
    else:
        parsed_value = extract_number(raw_value, data_type)
        format_label = when(
            has_non_numeric_characters(raw_value), "extracted"
        ).otherwise("plain")
    return (
        when(raw_value.isNull(), "missing")
        .when(parsed_value.isNull(), "failed")
        .otherwise(format_label)
    )


def count_parse_outcomes(bronze: Tables) -> DataFrame:
    """Count the values that are missing, unparseable or in each format, per date or numeric column."""
    outcomes_by_column = {
        column: _count_raw_values(bronze[table_name], column).withColumn(
            "outcome", _classify_parse_outcome(col("raw_value"), data_type)
        )
        for table_name, column, data_type in _TYPED_COLUMNS
    }
    return (
        union_labelled(outcomes_by_column, "column_name")
        .groupBy("column_name", "outcome")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("raw_value").alias("n_distinct"),
            F.min("raw_value").alias("example"),
        )
    )


def cast_numbers_without_repair(bronze: Tables) -> DataFrame:
    """Safely cast each distinct raw price and quantity to double and integer without cleaning it first."""
    value_counts = {
        column: _count_raw_values(bronze[table_name], column)
        for table_name, column, data_type in _TYPED_COLUMNS
        if isinstance(data_type, NumericType)
    }
    raw_value = col("raw_value")
    return union_labelled(value_counts, "source_column").withColumns(
        {
            "as_double": safe_cast(raw_value, DoubleType()),
            "as_int": safe_cast(raw_value, INTEGER),
        }
    )
