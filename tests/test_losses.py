"""Test that `cascade_loss` shuffles only the affected rows. All sales data is synthetic."""

import pytest

from tests import small_star
from tests.helpers import collect_sorted_rows, shuffled_rows
from tillhouse.quality.queries import cascade_loss

N_VALID = 3000


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_claims_on_valid_sales_are_not_shuffled(
    spark, tmp_path, set_conf, written_tables, threshold
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", threshold)
    sales = [
        *[(f"s-{n}", "2023-01-01", "st-1", "p-1", "1") for n in range(N_VALID)],
        *[
            (sale_id, "2023-01-01", "st-1", "p-4", "1")
            for sale_id in ("lost", "lost", "partly lost", "unclaimed")
        ],
        ("partly lost", "2023-01-01", "st-1", "p-1", "1"),
    ]
    claims = [
        *[(f"c-{n}", "2023-02-01", f"s-{n}", None) for n in range(N_VALID)],
        *[("copied", "2023-02-01", "lost", None)] * 2,
        ("survives", "2023-02-01", "partly lost", None),
        ("first on a sound sale", "2023-02-01", "s-1", None),
        ("first on a sound sale", "2023-02-02", "lost", None),
        ("first on a lost sale", "2023-02-01", "lost", None),
        ("first on a lost sale", "2023-02-02", "s-1", None),
    ]
    losses_df = cascade_loss(
        spark, small_star.write_exports(tmp_path, sales=sales, warranty=claims)
    )
    assert collect_sorted_rows(
        losses_df, "category_id", "products_lost", "lines_lost", "claims_lost"
    ) == [
        ("cat-3", 1, 3, 2),
        (None, 1, 0, 0),
    ]
    assert sum(map(shuffled_rows, [*written_tables, losses_df])) < N_VALID // 10
