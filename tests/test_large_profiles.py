"""Test that profiling tables too large to broadcast compares only candidate duplicate rows."""

from tests import busy_star
from tests.helpers import collect_sorted_rows, sum_shuffle_metric, shuffled_rows
from tillhouse.operators.profile import profile_table, verdicts
from tillhouse.quality.queries import quality_profile


def test_profile_without_broadcast_shuffles_few_rows_and_gives_same_counts(
    spark, tmp_path, set_conf
):
    folder = busy_star.write_exports(tmp_path)
    expected = collect_sorted_rows(quality_profile(spark, folder))
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    profile_df = quality_profile(spark, folder)
    assert shuffled_rows(profile_df) < busy_star.SMALL_ROW_LIMIT
    assert collect_sorted_rows(profile_df) == expected
    assert ("sales", "duplicate_rows", "*", 2) in expected


def test_verdict_reports_duplicates_for_skewed_and_null_keys(frame, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [
        *[(1, "a", n) for n in range(100)],
        (1, "a", 0),
        *[(None, "a", None)] * 3,
        (2, "b", None),
        (3, "b", None),
    ]
    profile_df = profile_table(
        frame("id int, `the part` string, n int", rows), ["id", "the part"]
    )
    findings = "duplicate_pks:id,the part=102,duplicate_rows:*=3,null_pks:id,the part=3,nulls:id=3,nulls:n=5"
    assert collect_sorted_rows(verdicts(profile_df, by=[])) == [
        ("WARNING", 5, findings)
    ]


def test_primary_key_check_shuffles_less_than_half_the_key_bytes(
    spark, set_conf, written_tables
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    n_keys, key_length = 100_000, 12
    df = spark.range(n_keys + 1).selectExpr(
        f"lpad(string(id % {n_keys}), {key_length}, '0') AS id"
    )
    profile_df = profile_table(df, ["id"])
    assert collect_sorted_rows(verdicts(profile_df, by=[])) == [
        ("WARNING", 2, "duplicate_pks:id=1,duplicate_rows:*=1")
    ]
    shuffle_bytes = sum(
        sum_shuffle_metric(table, "shuffleBytesWritten")
        for table in [*written_tables, profile_df]
    )
    assert shuffle_bytes < n_keys * key_length / 2
