from pyspark.sql.functions import expr, lit

from tests.helpers import collect_sorted_rows
from tillhouse.operators.integrity import ForeignKey
from tillhouse.operators.profile import (
    PROFILE_SCHEMA,
    column_statistics,
    compare_profiles,
    estimate_column_statistics,
    find_key_conflicts,
    profile_table,
    profile_tables,
    verdicts,
)

NAN = float("nan")


def test_profile_treats_nulls_and_nans_as_equal_to_themselves(frame):
    df = frame(
        "id int, `unit.price` double, shop string",
        [
            (1, NAN, "a"),
            (1, NAN, "a"),
            (1, 2.0, "b"),
            (None, None, None),
            (None, None, None),
        ],
    )
    parent_tables = {"shops": frame("shop string", [("a",), ("a",), (None,)])}
    assert collect_sorted_rows(
        profile_table(df, ["id"], [ForeignKey(("shop",), "shops")], parent_tables)
    ) == [
        ("duplicate_pks", "id", 3),
        ("duplicate_rows", "*", 2),
        ("invalid_fk", "shop", 3),
        ("null_pks", "id", 2),
        ("nulls", "id", 2),
        ("nulls", "shop", 2),
        ("nulls", "unit.price", 2),
        ("rows", "*", 5),
    ]


def test_foreign_keys_to_same_parent_are_counted_separately(frame):
    tables = {
        "tills": frame(
            "shop string, till bigint, spare int",
            [("a", 1, 2), ("a", 2, 9), ("a", None, 1)],
        ),
        "shifts": frame(
            "site string, at int", [("a", 1), ("b", 1), ("b", 1), ("a", None)]
        ),
    }
    till_key = ("shop", "till")
    foreign_keys = {
        "tills": [ForeignKey(("shop", "spare"), "tills", till_key)],
        "shifts": [
            ForeignKey(("site", "at"), "tills", till_key),
            ForeignKey(("site",), "tills", ("shop",)),
        ],
    }
    profile_df = profile_tables(tables, {"tills": till_key}, foreign_keys)
    assert collect_sorted_rows(
        profile_df.filter("check_name IN ('duplicate_pks', 'null_pks', 'invalid_fk')")
    ) == [
        ("shifts", "invalid_fk", "site", 2),
        ("shifts", "invalid_fk", "site,at", 3),
        ("tills", "duplicate_pks", "shop,till", 0),
        ("tills", "invalid_fk", "shop,spare", 1),
        ("tills", "null_pks", "shop,till", 1),
    ]


def test_empty_table_has_zero_counts(frame):
    empty_df = frame("id string", [])
    profile_df = profile_table(
        empty_df, ["id"], [ForeignKey(("id",), "self")], {"self": empty_df}
    )
    assert [row.n for row in profile_df.collect()] == [0] * 6
    assert collect_sorted_rows(column_statistics(empty_df)) == [("id", 0, 0, 0, 0)]
    assert collect_sorted_rows(estimate_column_statistics(empty_df)) == [
        ("id", 0, 0, 0)
    ]


def test_invalid_foreign_keys_alone_cause_a_warning(frame):
    profile_df = frame(
        PROFILE_SCHEMA,
        [
            ("a", "rows", "*", 9),
            ("a", "nulls", "x", 0),
            ("b", "rows", "*", 9),
            ("b", "invalid_fk", "x", 2),
        ],
    )
    assert collect_sorted_rows(verdicts(profile_df)) == [
        ("a", "ALL CLEAR", 0, ""),
        ("b", "WARNING", 1, "invalid_fk:x=2"),
    ]


def test_compare_profiles_keeps_unmatched_checks(frame):
    before_df = frame(PROFILE_SCHEMA, [("a", "nulls", "x", 5), ("a", "nulls", "y", 1)])
    after_df = frame(PROFILE_SCHEMA, [("a", "nulls", "x", 2)])
    assert collect_sorted_rows(compare_profiles(before_df, after_df)) == [
        ("a", "nulls", "x", 5, 2, -3),
        ("a", "nulls", "y", 1, None, None),
    ]


def test_distinguishes_key_conflicts_from_exact_duplicates(frame):
    duplicates = [(1, 1, None), (1, 1, None)]
    conflicts = [(2, 1, 1), (2, 2, None), (2, 2, None)]
    df = frame(
        "id int, b int, a int",
        [*duplicates, *conflicts, (3, 1, 1), (None, 1, 1), (None, 2, 2)],
    )
    assert collect_sorted_rows(find_key_conflicts(df, ["id"])) == [
        (1, 2, 1, ""),
        (2, 3, 2, "a,b"),
    ]


def test_column_statistics_count_code_points(frame):
    df = frame("name string", [("𝄞é",), ("𝄞é",), (" ",), (None,)])
    assert collect_sorted_rows(column_statistics(df)) == [("name", 4, 1, 2, 5)]


def test_approx_distinct_is_within_tolerance_and_capped_at_non_null_count(spark):
    df = spark.range(100_000).select(
        "id", expr("nullif(id % 30000, 0) AS repeated"), lit("").alias("blank")
    )
    stats = {row.column_name: row for row in estimate_column_statistics(df).collect()}
    assert 97_000 <= stats["id"].approx_distinct <= 100_000
    assert abs(stats["repeated"].approx_distinct - 29_999) < 900
    assert (stats["repeated"].n_null, stats["blank"].approx_distinct) == (4, 1)
