"""Drop, flag or fill missing values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from tillhouse.functions.names import quoted


def any_missing(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when any of the columns is null."""
    return expr(" OR ".join(f"{quoted(name)} IS NULL" for name in columns))


def require_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the columns. Use `any_missing` to select the dropped rows."""
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def flag_missing(df: DataFrame, flag_columns: Mapping[str, str]) -> DataFrame:
    """Add the named indicator for each column in `flag_columns`: 1 if the column is null, otherwise 0."""
    flag_exprs = [
        f"int({quoted(name)} IS NULL) AS {quoted(flag)}"
        for name, flag in flag_columns.items()
    ]
    return df.selectExpr("*", *flag_exprs) if flag_exprs else df


def fill_missing(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Fill nulls in each given column with a constant or expression, preserving the column's type."""
    if not fill_values:
        return df
    column_types = dict(df.dtypes)
    return df.withColumns(
        {
            name: coalesce(quoted(name), lit(value).cast(column_types[name]))
            for name, value in fill_values.items()
        }
    )
