"""Column medians as lazy scalar subqueries that can be used in any DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, percentile_approx
from pyspark.sql.types import DecimalType

from tillhouse.functions.names import quoted

_MAX_DIGITS = 13
_BAND_WIDTH = 1_000_000


def exact_median(rows: DataFrame, column: str) -> Column:
    """Return the exact median of a decimal column, rounded to its scale. Nulls are ignored.

    Spark's built-in median collects every distinct value in one task. This buckets values into
    fixed-width bands: one aggregation finds the median band, and a second searches it with all other
    values clamped to its bounds. Memory use for both is bounded by the data type, not the data volume.
    """
    data_type = rows.schema[column].dataType
    if not isinstance(data_type, DecimalType) or data_type.precision > _MAX_DIGITS:
        raise TypeError(f"{column} must be a decimal of at most {_MAX_DIGITS} digits")
    scale_factor = 10**data_type.scale
    histogram = (
        rows.groupBy(
            expr(f"CAST({quoted(column)} * {scale_factor} AS BIGINT) AS value")
        )
        .agg(expr("count(*) AS weight"))
        .selectExpr("*", f"floor(value / {_BAND_WIDTH}) * {_BAND_WIDTH} AS band")
    )
    median_band = histogram.selectExpr("percentile(band, 0.5, weight)").scalar()
    # If the two middle values lie in different bands, `middle` falls into the gap between them.
    median_sql = f"""
        CASE WHEN any(band = middle)
             THEN percentile(
                 IF(band < middle, middle, IF(band > middle, middle + {_BAND_WIDTH}, value)),
                 0.5,
                 weight)
             ELSE (max(IF(band < middle, value, NULL)) + min(IF(band > middle, value, NULL))) / 2
        END"""
    return (
        histogram.withColumn("middle", median_band)
        .selectExpr(
            f"CAST(CAST({median_sql} AS DECIMAL(15, 1)) / {scale_factor} AS {data_type.simpleString()})"
        )
        .scalar()
    )


def approximate_median(
    rows: DataFrame, column: str, rank_error: float = 0.0001
) -> Column:
    """Return a column value whose relative rank is within `rank_error` of the median, in a single pass."""
    return rows.select(
        percentile_approx(quoted(column), 0.5, round(1 / rank_error))
    ).scalar()
