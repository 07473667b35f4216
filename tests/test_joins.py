import pytest
from pyspark.sql.functions import spark_partition_id

from tests.helpers import executed_plan, collect_sorted_rows, sum_shuffle_metric
from tillhouse.operators.joins import lookup_join, salted_join


@pytest.fixture
def crowded(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    df = spark.range(90_000, numPartitions=8)
    return df.selectExpr("IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS a")


def test_lookup_join_rejects_mismatched_key_types(frame):
    with pytest.raises(TypeError, match="int on one side and bigint"):
        lookup_join(frame("id int", []), frame("id bigint", []), "id")


def test_lookup_join_splits_skewed_partition_when_plain_join_does_not(
    spark, crowded, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.shuffle.partitions", 32)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    lookup_df = spark.range(90_000).selectExpr("id * 2 AS key").groupBy("key").count()

    def get_aggregation_plan(joined_df):
        return executed_plan(joined_df.groupBy("key").agg({"a": "max", "count": "max"}))

    assert "skew=true" not in get_aggregation_plan(crowded.join(lookup_df, "key"))
    assert "skew=true" in get_aggregation_plan(lookup_join(crowded, lookup_df, "key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(frame, how):
    left = frame(
        "key string, n int",
        [(key, n % 20) for key in ("a", "b", "c", None) for n in range(30)],
    )
    right = frame(
        "key string, m int", [("a", 1), ("a", 2), ("b", 3), ("d", 4), (None, 5)]
    )
    assert collect_sorted_rows(
        salted_join(left, right, ["key"], 5, how)
    ) == collect_sorted_rows(left.join(right, "key", how))


def test_salted_join_distributes_hot_key_without_aqe(spark, crowded, set_conf):
    set_conf("spark.sql.adaptive.enabled", False)
    set_conf("spark.sql.shuffle.partitions", 64)
    joined_df = salted_join(crowded, spark.range(90_000).toDF("key"), ["key"], 8)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 10_000


def test_key_hash_adds_under_six_bytes_per_shuffled_row(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(20_000)
    lookup_df = spark.range(19_999, 39_999)
    baseline_bytes = sum_shuffle_metric(df.join(lookup_df, "id"), "shuffleBytesWritten")
    assert (
        sum_shuffle_metric(lookup_join(df, lookup_df, "id"), "shuffleBytesWritten")
        - baseline_bytes
        < 6 * 40_000
    )
