"""Rolling sums and smoothing over tables that hold one row per series and day."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    date_sub,
    floor,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)
from pyspark.sql.window import WindowSpec

# Maximum orders of magnitude spanned by the weights in a smoothing block, well below overflow.
_BLOCK_DECADES = 100


def calendar_window(
    series: Sequence[str], day: str, start: int, end: int
) -> WindowSpec:
    """Return a per-series range window between two day offsets. Negative offsets look back."""
    return Window.partitionBy(*series).orderBy(unix_date(day)).rangeBetween(start, end)


def with_calendar_aggregates(
    df: DataFrame, aggregates: Mapping[str, Column], day: str, start: int, end: int
) -> DataFrame:
    """Add rolling aggregates over day offsets `start` to `end` for a single series.

    A window function would move the whole series into one partition. Instead, each row is exploded
    to the dates whose frames include it and aggregated with a groupBy.
    """
    if not start <= 0 <= end:
        raise ValueError("the frame must include the date itself")
    current_row = F.max(when(col("_offset") == 0, struct(*df.columns)))
    return (
        df.selectExpr("*", f"explode(sequence({start}, {end})) AS _offset")
        .groupBy(date_sub(day, "_offset"))
        .agg(
            current_row.alias("_row"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
        .filter("_row IS NOT NULL")
        .select("_row.*", *aggregates)
    )


def with_exponential_smoothing(
    df: DataFrame,
    output_col: str,
    value_col: str,
    series: Sequence[str],
    day: str,
    weight: float,
) -> DataFrame:
    """Add `weight * value + (1 - weight) * previous result`, seeded with each series' first value.

    The recurrence unrolls to a running sum with exponentially growing weights. These would overflow
    on a long series, so the sum is computed per block and earlier blocks are carried over afterwards.
    """
    if not 0 < weight < 1:
        raise ValueError("weight must lie strictly between 0 and 1")
    decay = 1 - weight
    block_size = max(1, int(_BLOCK_DECADES / -math.log10(decay)))
    series_window = Window.partitionBy(*series).orderBy(day)
    block_window = Window.partitionBy(*series, "_block").orderBy(day)
    index = col("_index")
    block_offset = col("_index") % block_size
    contribution = col(value_col).cast("double") * when(index == 0, 1.0).otherwise(
        weight
    )
    block_total = when(block_offset == block_size - 1, col("_own"))
    carryover = aggregate(
        "_block_ends", lit(0.0), lambda acc, x: acc * decay**block_size + x
    )
    return (
        df.withColumn("_index", row_number().over(series_window) - 1)
        .withColumns(
            {"_block": floor(index / block_size), "_faded": F.pow(decay, block_offset)}
        )
        .withColumn(
            "_own",
            F.sum(contribution / col("_faded")).over(block_window) * col("_faded"),
        )
        .withColumn(
            "_block_ends",
            collect_list(block_total).over(
                series_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select(
            *df.columns,
            (col("_own") + carryover * decay * col("_faded")).alias(output_col),
        )
    )
