"""Order-dependent sums over groups that are too large for one task.

A window function sends each group to a single task. These operators cut a large group into
slices of neighbouring rows, run the window inside every slice, and pass across the cuts only
what the next slice needs: a few rows for a trailing sum, one subtotal for a running total.
Where the cuts fall affects the speed and never the result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    col,
    collect_set,
    count,
    desc,
    explode,
    from_json,
    isnotnull,
    isnull,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType
from pyspark.sql.window import WindowSpec

from tillhouse.operators.frames import shuffle_partitions

MIN_SLICE_ROWS = 200_000
_MAX_SLICES = 100_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 20
_SLICE = "_slice"


def range_slices(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> Column | None:
    """An expression that numbers slices of about equal size, or None if no group needs cutting.

    Runs a count and draws a sample whose size depends only on the number of slices. The
    expression suits any table with these columns, so `rows` can be a cheap stand-in for it. It is
    null in the groups that stay whole, which spares their rows the search and all lending.
    """
    n_rows = rows.count()
    most_slices = min(
        shuffle_partitions(rows.sparkSession) * _SLICES_PER_PARTITION, _MAX_SLICES
    )
    slice_rows = max(min_slice_rows, n_rows / most_slices)
    if n_rows <= slice_rows:
        return None

    keys = rows.select(*group, *order)
    position = struct(*group, *order)
    samples_per_slice = min(_SAMPLES_PER_SLICE, int(slice_rows))
    group_hash = F.hash(lit(0), *group)
    n_cuts, cuts_json, cut_groups = (
        keys.sample(samples_per_slice / slice_rows, seed=0)
        .withColumn(
            "_place", row_number().over(Window.partitionBy(*group).orderBy(*order))
        )
        .filter(col("_place") % samples_per_slice == 0)
        .agg(
            collect_set(position).alias("cuts"), collect_set(group_hash).alias("groups")
        )
        .select(size("cuts"), to_json("cuts"), "groups")
        .first()
    )
    if n_cuts == 0:
        return None

    # A binary search that counts the cuts at or before the row. The array folds to a constant.
    cuts = sort_array(from_json(lit(cuts_json), ArrayType(keys.schema)))
    strides = [2**power for power in reversed(range(n_cuts.bit_length()))]
    cuts_passed = aggregate(
        lit(strides),
        lit(0),
        lambda passed, stride: when(
            try_element_at(cuts, passed + stride) <= position, passed + stride
        ).otherwise(passed),
    )
    return when(group_hash.isin(cut_groups), cuts_passed)


def _trailing_sum(value: str, in_order: WindowSpec, length: int) -> Column:
    """The difference of two running sums. A sliding frame would be added up anew for every row."""
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    too_early = in_order.rowsBetween(Window.unboundedPreceding, -length)
    return when(
        count(value).over(so_far) > count(value).over(too_early),
        F.sum(value).over(so_far) - zeroifnull(F.sum(value).over(too_early)),
    )


def with_trailing_sum(
    rows: DataFrame,
    name: str,
    value: str,
    group: Sequence[str],
    order: Sequence[str],
    length: int,
    slices: Column | None,
) -> DataFrame:
    """Add the sum of `value` over each row and up to `length - 1` rows before it in its group.

    `value` must be exact, so an integer or a decimal, and `order` unique within a group. `slices`
    is any expression that never falls along that order, such as the one from `range_slices`; None
    keeps each group in one piece.
    """
    reach = length - 1
    if slices is None or reach == 0:
        in_order = Window.partitionBy(*group).orderBy(*order)
        return rows.withColumn(name, _trailing_sum(value, in_order, length))

    sliced = rows.withColumn(_SLICE, slices)
    in_slice = Window.partitionBy(*group, _SLICE)
    tails = (
        sliced.filter(isnotnull(_SLICE))
        .select(*group, *order, value, _SLICE)
        .withColumn("_from_end", row_number().over(in_slice.orderBy(*map(desc, order))))
        .filter(col("_from_end") <= reach)
    )
    # A slice can be shorter than the frame, so one row may have to be lent to several slices.
    ahead = Window.partitionBy(*group).orderBy(*order).rowsBetween(1, reach)
    lent = (
        tails.withColumn("_borrowers", collect_set(_SLICE).over(ahead))
        .withColumn(_SLICE, explode(array_except("_borrowers", array(_SLICE))))
        .select(*group, *order, value, _SLICE, lit(True).alias("_lent"))
    )
    return (
        sliced.unionByName(lent, allowMissingColumns=True)
        .withColumn(name, _trailing_sum(value, in_slice.orderBy(*order), length))
        .filter(isnull("_lent"))
        .drop(_SLICE, "_lent")
    )


def with_running_totals(
    rows: DataFrame,
    totals: Mapping[str, Column],
    order: Sequence[str],
    slices: Column | None,
) -> DataFrame:
    """Add, under each name, the sum of a non-null value over this and all earlier rows.

    `order` must be unique in the table; `slices` is as in `with_trailing_sum`.
    """
    if slices is None:
        so_far = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return rows.withColumns(
            {name: F.sum(value).over(so_far) for name, value in totals.items()}
        )

    sliced = rows.withColumn(_SLICE, slices)
    earlier_slices = Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = [
        zeroifnull(F.sum(name).over(earlier_slices)).alias(name) for name in totals
    ]
    offsets = (
        sliced.groupBy(_SLICE)
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .select(_SLICE, struct(*carried).alias("_offset"))
    )
    so_far = (
        Window.partitionBy(_SLICE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.join(offsets, _SLICE)
        .withColumns(
            {
                name: col("_offset")[name] + F.sum(value).over(so_far)
                for name, value in totals.items()
            }
        )
        .drop(_SLICE, "_offset")
    )
