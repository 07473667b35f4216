"""Standardize column names and data types."""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    NumericType,
    StringType,
    StructType,
)

from tillhouse.functions.names import quoted
from tillhouse.functions.parsing import (
    clean_text,
    extract_number,
    parse_date,
    safe_cast,
)


def lower_column_names(df: DataFrame) -> DataFrame:
    """Lowercase all column names. Raise `ValueError` if any names collide as a result."""
    lowercase_names = [name.lower() for name in df.columns]
    duplicate_names = sorted(
        name for name, count in Counter(lowercase_names).items() if count > 1
    )
    if duplicate_names:
        raise ValueError(
            f"column names collide in lower case: {', '.join(duplicate_names)}"
        )
    return df if lowercase_names == df.columns else df.toDF(*lowercase_names)


@cache
def _build_cast_expression(
    name: str,
    source: DataType,
    target: DataType | str,
    repair_numbers: bool,
    date_formats: tuple[str, ...],
) -> Column:
    """Build a column's cast expression. Cached because it is slow to build and reusable across tables."""
    value = col(quoted(name))
    target = DataType.fromDDL(target) if isinstance(target, str) else target
    if isinstance(target, StringType):
        return clean_text(value if source == target else value.cast(target))
    if not isinstance(source, StringType):
        return value.try_cast(target)
    if isinstance(target, DateType):
        return parse_date(value, date_formats)
    if isinstance(target, NumericType) and repair_numbers:
        return extract_number(value, target)
    return safe_cast(value, target)


def standardize(
    df: DataFrame,
    column_types: Mapping[str, DataType | str],
    repair_numbers: bool = True,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Lowercase the column names and cast the listed columns without dropping rows.

    Strings are trimmed and lowercased. Values that can't be cast become null.

    Args:
        column_types: The target type of each column, as a `DataType` or a DDL string such as 'date'.
        repair_numbers: Strip units and currency symbols around numbers. If False, such values become null.
        date_formats: Spark date patterns to accept besides yyyy-MM-dd and dd-MM-yyyy.
    """
    df = lower_column_names(df)
    return df.withColumns(
        {
            name: _build_cast_expression(
                name,
                df.schema[name].dataType,
                target,
                repair_numbers,
                tuple(date_formats),
            )
            for name, target in column_types.items()
        }
    )


def require_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, or raise `TypeError` if any is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'absent')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise TypeError("; ".join(errors))
    return df.select(*map(quoted, schema.names))


def decimals_as_doubles(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for reporting tools. Apply only after all sums and comparisons."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: col(quoted(name)).cast("double") for name in decimal_columns}
    )
