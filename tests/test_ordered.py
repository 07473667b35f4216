import random
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tests.helpers import day, executed_plan, sorted_rows, collect_sorted_rows
from tillhouse.operators.ordered import (
    range_slices,
    with_running_totals,
    with_trailing_sum,
)
from tillhouse.operators.time_series import (
    with_calendar_aggregates,
    with_exponential_smoothing,
)

SCHEMA = "team string, place int, value int"


def random_rows(n_rows: int) -> list[tuple]:
    rng = random.Random(n_rows)
    teams = [None, None, None, "big", "big", "small"]
    return [
        (rng.choice(teams), position, rng.choice([None, -2, 1, 50]))
        for position in range(n_rows)
    ]


def reference_trailing_window(rows: list[tuple], window_size: int) -> list[tuple]:
    values_by_team, result = {}, []
    for team, position, value in sorted(rows, key=lambda row: row[1]):
        values_by_team.setdefault(team, []).append(value)
        non_null_values = [
            value for value in values_by_team[team][-window_size:] if value is not None
        ]
        result.append(
            (team, position, value, sum(non_null_values) if non_null_values else None)
        )
    return sorted_rows(result)


@pytest.mark.parametrize("slices", [None, "place", "place DIV 5", "place DIV 100"])
@pytest.mark.parametrize("length", [1, 7])
def test_trailing_sum_is_independent_of_slice_boundaries(frame, slices, length):
    rows = random_rows(400)
    slice_expr = expr(slices) if slices else None
    result_df = with_trailing_sum(
        frame(SCHEMA, rows), "sum", "value", ["team"], ["place"], length, slice_expr
    )
    assert collect_sorted_rows(result_df) == reference_trailing_window(rows, length)


def test_slice_boundaries_from_another_dataframe_give_same_sums(frame):
    rows = random_rows(3000)
    slice_expr = range_slices(
        frame(SCHEMA, random_rows(2000)), ["team"], ["place"], min_slice_rows=50
    )
    assert slice_expr is not None
    result_df = with_trailing_sum(
        frame(SCHEMA, rows), "sum", "value", ["team"], ["place"], 7, slice_expr
    )
    assert collect_sorted_rows(result_df) == reference_trailing_window(rows, 7)


def test_skewed_group_is_sliced_evenly(spark):
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, NULL, date_from_unix_date(int(id % 500))) AS day",
        "concat('sale-', id) AS sale",
    )
    slice_expr = range_slices(df, ["day"], ["sale"], min_slice_rows=100)
    assert df.groupBy("day", slice_expr).count().agg(F.max("count")).first()[0] < 8_000


def test_small_groups_are_not_sliced(spark):
    df = spark.range(60_000).selectExpr("id % 500 AS day", "id")
    assert range_slices(df, ["day"], ["id"], min_slice_rows=100) is None
    assert range_slices(df, [], ["id"]) is None


@pytest.mark.parametrize("min_slice_rows", [10, 10_000])
def test_running_totals_with_many_ties(frame, min_slice_rows):
    rows = sorted_rows((n % 3, f"id-{n}", n) for n in range(1000))
    df = frame("score int, id string, value int", rows)
    order_by = ["score", "id"]
    totals = {"place": lit(1), "so_far": col("value")}
    result_df = with_running_totals(
        df, totals, order_by, range_slices(df, [], order_by, min_slice_rows)
    )
    expected = zip(
        rows, enumerate(accumulate(row[2] for row in rows), start=1), strict=True
    )
    assert collect_sorted_rows(result_df) == [
        (*row, *running_totals) for row, running_totals in expected
    ]


def test_calendar_windows_handle_date_gaps_and_avoid_single_partition(frame):
    values = {"2023-01-01": 1, "2023-01-07": 10, "2023-01-08": 100, "2023-02-01": None}
    daily_df = frame(
        "day date, value int", [(day(date), value) for date, value in values.items()]
    )
    trailing_week_df = with_calendar_aggregates(
        daily_df, {"week": F.sum("value")}, "day", -6, 0
    )
    assert [row[2] for row in collect_sorted_rows(trailing_week_df)] == [
        1,
        11,
        110,
        None,
    ]
    assert "SinglePartition" not in executed_plan(trailing_week_df)
    lookahead_df = with_calendar_aggregates(daily_df, {"days": count("*")}, "day", 0, 1)
    assert [row[2] for row in collect_sorted_rows(lookahead_df)] == [1, 2, 1, 1]


@pytest.mark.parametrize("weight", [0.25, 0.9])
def test_exponential_smoothing_matches_recurrence_on_long_series(frame, weight):
    rng = random.Random(0)
    series = {
        "long": [rng.uniform(1, 1e9) for _ in range(4000)],
        "fading": [1e20] + [0.0] * 250,
        "single": [-5.0],
    }
    rows, expected = [], []
    for name, values in sorted(series.items()):
        rows += [
            (name, day("2000-01-01") + timedelta(2 * n), value)
            for n, value in enumerate(values)
        ]
        expected += accumulate(
            values, lambda smoothed, value: weight * value + (1 - weight) * smoothed
        )
    daily_df = frame("shop string, day date, value double", rows)
    smoothed_df = with_exponential_smoothing(
        daily_df, "smoothed", "value", ["shop"], "day", weight
    )
    assert [row[3] for row in collect_sorted_rows(smoothed_df)] == pytest.approx(
        expected, rel=1e-11, abs=0
    )
