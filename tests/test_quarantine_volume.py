"""Test quarantine shuffle volume when no table can be broadcast. All data is synthetic."""

import pytest

from tests.helpers import collect_sorted_rows
from tillhouse.operators.integrity import ForeignKey, flag_has_parent

N_KEYS = 2000


@pytest.fixture(autouse=True)
def no_broadcasts(set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)


def test_flag_has_parent_uses_single_join_when_parent_is_larger(spark):
    child_df = spark.range(-10, 10 * N_KEYS, 10)
    parent_df = spark.range(10 * N_KEYS)
    flagged_df = flag_has_parent(
        child_df,
        parent_df,
        ForeignKey(("id",), "parent", parent_is_larger=True),
        "found",
    )
    assert collect_sorted_rows(flagged_df.groupBy("found").count()) == [
        (False, 1),
        (True, N_KEYS),
    ]
    assert (
        flagged_df._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    )
