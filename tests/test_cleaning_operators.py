import random
import statistics
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.types import StructType

from tests.helpers import day, sorted_rows, collect_sorted_rows
from tillhouse.operators.dedupe import count_copies, expand_copies, deduplicate_by_key
from tillhouse.operators.medians import approximate_median, exact_median
from tillhouse.operators.missing import (
    any_missing,
    fill_missing,
    flag_missing,
    require_values,
)
from tillhouse.operators.standardize import (
    lower_column_names,
    require_schema,
    standardize,
)
from tillhouse.schema import DATE, INTEGER, TEXT

TYPES = {"id": TEXT, "day": DATE, "units": INTEGER}


def test_standardize_is_idempotent(frame):
    raw_df = frame(
        "ID string, Day string, Units string, Note string",
        [(" A ", "02-01-2023", "-3 pcs", " X")],
    )
    result_df = standardize(raw_df, TYPES)
    assert result_df.columns == ["id", "day", "units", "note"]
    assert (
        collect_sorted_rows(result_df)
        == collect_sorted_rows(standardize(result_df, TYPES))
        == [("a", day("2023-01-02"), -3, " X")]
    )


def test_numeric_columns_are_cast_without_string_parsing(frame):
    typed_df = frame("id int, day date, units double", [(7, None, 1.0e7)])
    assert collect_sorted_rows(standardize(typed_df, TYPES)) == [
        ("7", None, 10_000_000)
    ]


def test_number_repair_can_be_disabled(frame):
    raw_df = frame("units string", [("3 pcs",), ("1e2",)])
    assert collect_sorted_rows(
        standardize(raw_df, {"units": INTEGER}, repair_numbers=False)
    ) == [(100,), (None,)]


def test_standardize_accepts_type_names_and_extra_date_formats(frame):
    raw_df = frame(
        "day string, price string",
        [("2023/01/05", "USD 2.5"), ("06-01-2023", "3"), ("soon", "")],
    )
    typed_df = standardize(
        raw_df, {"day": "date", "price": "float"}, date_formats=["yyyy/MM/dd"]
    )
    assert collect_sorted_rows(typed_df) == [
        (day("2023-01-05"), 2.5),
        (day("2023-01-06"), 3),
        (None, None),
    ]


def test_rejects_column_names_that_differ_only_in_case(frame):
    with pytest.raises(ValueError, match="price"):
        lower_column_names(frame("a int, b int", []).toDF("Price", "PRICE"))


def test_schema_validation_reports_all_mismatches(frame):
    with pytest.raises(
        TypeError, match="a should be int but is string; b should be date but is absent"
    ):
        require_schema(frame("a string", []), StructType.fromDDL("a int, b date"))


def test_deduplication_keeps_whole_rows_and_orders_nulls_last(frame):
    df = frame(
        "id string, a int, b string",
        [
            ("x", None, "a"),
            ("x", 2, None),
            ("x", 2, "z"),
            ("x", 3, "a"),
            (None, 1, None),
            (None, None, None),
        ],
    )
    assert collect_sorted_rows(deduplicate_by_key(df, ["id"], count_as="n")) == [
        ("x", 2, "z", 4),
        (None, 1, None, 2),
    ]
    assert collect_sorted_rows(deduplicate_by_key(df, ["id"], order=["b"]))[0] == (
        "x",
        3,
        "a",
    )


def test_deduplication_on_all_columns_removes_only_exact_duplicates(frame):
    df = frame("a int, b int", [(1, 1), (1, 1), (1, None)])
    assert collect_sorted_rows(deduplicate_by_key(df, ["a", "b"])) == [
        (1, 1),
        (1, None),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_deduplication_is_independent_of_row_order_and_partitioning(frame, partitions):
    rng = random.Random(partitions)
    rows = [
        (key, a, b)
        for key in range(20)
        for a in (None, key % 3, 5)
        for b in (None, "é", "z")
    ]
    rng.shuffle(rows)
    deduplicated_df = deduplicate_by_key(
        frame("id int, a int, b string", rows).repartition(partitions), ["id"]
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (key, key % 3, "z") for key in range(20)
    ]


def test_expand_copies_round_trips_and_splits_skewed_group_across_partitions(frame):
    copy_counts = [("a", 1), ("b", 10_000), (None, 250_001)]
    expanded_df = expand_copies(
        frame("id string, copies bigint", [*copy_counts, ("none", 0)])
    )
    assert collect_sorted_rows(count_copies(expanded_df)) == sorted_rows(copy_counts)
    partition_counts_df = expanded_df.groupBy(spark_partition_id()).count()
    assert max(row["count"] for row in partition_counts_df.collect()) < 150_000


def test_require_values_and_any_missing_are_complementary(frame):
    df = frame(
        "a int, b double", [(1, 1.0), (1, float("nan")), (1, None), (None, None)]
    )
    assert require_values(df, ["a", "b"]).count() == 2
    assert df.filter(any_missing(["a", "b"])).count() == 2


def test_flags_and_fills_missing_values(frame):
    df = frame("units int, name string", [(None, None), (2, "")])
    filled_df = fill_missing(
        flag_missing(df, {"units": "was_missing"}), {"units": 0.0, "name": lit("?")}
    )
    assert filled_df.dtypes[0] == ("units", "int")
    assert collect_sorted_rows(filled_df) == [(0, "?", 1), (2, "", 0)]


@pytest.mark.parametrize(
    "prices",
    [
        ["5"],
        ["0.01", "0.02"],
        ["-0.01", "-0.02"],
        ["-0.01", "0"],
        ["9999.99", "10000.00"],
        ["1", "2", "25000", "9999999999.99"],
        ["-9999999999.99", "9999999999.98"],
        ["3", "3", "3", "3", "70000", "-70000"],
        [f"{number**3 % 9_000_017}.{number % 100:02d}" for number in range(-300, 700)],
    ],
    ids=lambda prices: "+".join(prices[:4]),
)
def test_exact_median(spark, frame, prices):
    amounts = [Decimal(price) for price in prices]
    df = frame("price decimal(12, 2)", [(amount,) for amount in [*amounts, None, None]])
    expected = statistics.median(amounts).quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert spark.range(1).select(exact_median(df, "price")).first()[0] == expected


@pytest.mark.parametrize("median", [exact_median, approximate_median])
@pytest.mark.parametrize("rows", [[], [(None,)]])
def test_median_is_null_for_empty_or_all_null_input(spark, frame, median, rows):
    assert (
        spark.range(1)
        .select(median(frame("price decimal(12, 2)", rows), "price"))
        .first()[0]
        is None
    )


def test_approximate_median_is_within_rank_error_bound(spark):
    df = spark.range(200_000, numPartitions=5).selectExpr(
        "pmod(id * 7919, 200000) AS rank"
    )
    assert (
        abs(spark.range(1).select(approximate_median(df, "rank")).first()[0] - 100_000)
        <= 21
    )
