"""Tests for column functions. The malformed dates, numbers and CSV lines are synthetic."""

import statistics
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, DoubleType

from tests.helpers import day
from tillhouse.functions.arithmetic import pooled_stddev, ratio, rounded_percent
from tillhouse.functions.dates import month_number, years_since
from tillhouse.functions.labels import (
    label_by_membership,
    label_by_sign,
    label_by_threshold,
)
from tillhouse.functions.names import quoted, text_literal
from tillhouse.functions.parsing import (
    clean_text,
    extract_number,
    parse_date,
    safe_cast,
)
from tillhouse.plans.features import PRICE_BUCKETS, REGIONS, revenue_bucket
from tillhouse.schema import INTEGER, PRICE


@pytest.fixture
def check(frame):
    def assert_mapping(column_fn, expected: dict, input_type: str = "string"):
        input_df = frame(
            f"value {input_type}", [(value,) for value in expected]
        ).repartition(1)
        assert (
            dict(input_df.select("value", column_fn(col("value"))).collect())
            == expected
        )

    return assert_mapping


def test_clean_text_only_trims_spaces_and_lowercases(check):
    check(
        clean_text,
        {
            "  CAMÉRA  Kit ": "caméra  kit",
            "A\t": "a\t",
            "   ": "",
            "ЖЁ": "жё",
            None: None,
        },
    )


def test_parse_date_accepts_only_two_strict_formats(check):
    valid = {
        "2023-01-05": day("2023-01-05"),
        "05-01-2023": day("2023-01-05"),
        "29-02-2024": day("2024-02-29"),
        "0001-01-01": day("0001-01-01"),
        "31-12-9999": day("9999-12-31"),
    }
    invalid = [
        "5-1-2023",
        "2023-1-5",
        "2023/01/05",
        "2023-02-29",
        "0000-01-01",
        "01-01-0000",
        "",
        None,
    ]
    with_extra_chars = [
        " 2023-01-05",
        "2023-01-05 ",
        "2023-01-05\n",
        "2023-01-05 00:00:00",
        "+2023-01-05",
    ]
    check(parse_date, {**valid, **dict.fromkeys(invalid + with_extra_chars)})


def test_quantities_preserve_sign_and_truncate_fraction(check):
    valid = {
        "-3 pcs": -3,
        "qty 3": 3,
        "1,200": 1200,
        "2.75": 2,
        "-2.75": -2,
        "-.5": 0,
        "5.": 5,
    }
    precision_cases = {
        "16777217": 16777217,
        "-2147483648": -(2**31),
        "2." + "9" * 30: 2,
        "0" * 50 + "7": 7,
    }
    invalid = ["1-2", "1.2.3", "n/a", "-", ".", "", "--1", "2147483648", "9" * 60, None]
    check(
        lambda text: extract_number(text, INTEGER),
        {**valid, **precision_cases, **dict.fromkeys(invalid)},
    )


def test_prices_round_to_cents_half_away_from_zero(check):
    valid = {
        "$1,122.99": "1122.99",
        "732.955": "732.96",
        "-0.005": "-0.01",
        "0.004" + "9" * 50: "0",
    }
    invalid = ["approx. 12.00", "on request", "10000000000", "9999999999.995", "9" * 60]
    expected = {text: Decimal(amount) for text, amount in valid.items()}
    check(
        lambda text: extract_number(text, PRICE), {**expected, **dict.fromkeys(invalid)}
    )


def test_safe_cast_returns_null_for_malformed_values(check):
    invalid = dict.fromkeys(
        ["3 pcs", "1,200", "NaN", "Infinity", "1e999", "1d", "0x1p3", "4\t", "", None]
    )
    check(
        lambda text: safe_cast(text, DoubleType()),
        {" 4 ": 4.0, "+.5": 0.5, "1e2": 100.0, **invalid},
    )
    check(
        lambda text: safe_cast(text, INTEGER),
        {"-3.9": -3, "1e2": 100, "3e9": None, **invalid},
    )
    check(lambda text: safe_cast(text, BooleanType()), {"true": True, "perhaps": None})


def test_thresholds_are_exclusive(check):
    buckets = {
        3001: "high",
        3000: "medium",
        750: "low",
        0: None,
        -1: "negative",
        None: None,
    }
    check(revenue_bucket, buckets, "int")
    tiers = {1501: "premium", 1500: "midrange", 500: "budget", 0: None, -5: None}
    check(lambda price: label_by_threshold(price, PRICE_BUCKETS), tiers, "int")


def test_labels_by_sign_and_membership(check):
    check(
        lambda value: label_by_sign(value, "sale", "return"),
        {2: "sale", -2: "return", 0: None},
        "int",
    )
    regions = {
        "japan": "APAC",
        "uae": "ME",
        "unknown": "UNKNOWN",
        "u.s.a.": None,
        None: None,
    }
    check(lambda country: label_by_membership(country, REGIONS), regions)


def test_ratio_is_null_for_zero_denominator(check):
    check(lambda value: ratio(lit(1), value), {0: None, 4: 0.25, None: None}, "int")


def test_percentages_round_half_up(check):
    check(
        lambda numerator: rounded_percent(numerator, lit(2000)),
        {1: 0.1, 57: 2.9, 58: 2.9, 4001: 200.1},
        "bigint",
    )


@pytest.mark.parametrize(
    "groups",
    [
        [[1, 2, 6], [10], [-4, -4]],
        [[0.1] * 3, [0.1] * 7, [0.1]],
        [[1e9, 1e9 + 2], [1e9 + 5] * 3, [1e9 - 1]],
        [[1e15], [3, 4] * 5000],
    ],
    ids=["plain", "constant", "far from zero", "one outlier"],
)
def test_pooled_stddev_is_numerically_stable(frame, groups):
    group_stats = [
        (len(group), statistics.mean(group), statistics.pvariance(group))
        for group in groups
    ]
    stats_df = frame(
        "size bigint, mean double, variance double", [*group_stats, (5, None, None)]
    )
    (actual,) = stats_df.agg(pooled_stddev(*map(col, stats_df.columns))).first()
    values = [value for group in groups for value in group]
    assert actual == pytest.approx(statistics.stdev(values), rel=1e-7, abs=0)


def test_calendar_differences_ignore_days(check):
    ages = {
        day("2023-12-31"): 1,
        day("2024-12-31"): 0,
        day("2025-01-01"): -1,
        None: None,
    }
    check(lambda launch_date: years_since(launch_date, day("2024-01-01")), ages, "date")
    months = {day("2024-01-01"): 1, day("2023-12-01"): 0, day("2022-12-31"): -12}
    check(
        lambda date: month_number(date) - month_number(lit(day("2023-12-31"))),
        months,
        "date",
    )


def test_escapes_special_characters_in_sql_identifiers_and_literals(spark):
    text = "it's a `b.c` \\n"
    row = spark.range(1).selectExpr(f"{text_literal(text)} AS {quoted(text)}").first()
    assert row.asDict() == {text: text}


def reference_split_csv(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character.strip('"')
        elif character == ",":
            fields.append("")
            state = "start"
        elif state == "closed" and character != '"':
            return None
        elif state == "start" and character == '"':
            state = "quoted"
        else:
            fields[-1] += character
            state = "quoted" if state == "closed" else "literal"
    return None if state == "quoted" else fields
