from graphlib import CycleError

import pytest

from tests.helpers import collect_sorted_rows
from tillhouse.operators.integrity import (
    ForeignKey,
    ForeignKeyViolation,
    cascade_drop_orphans,
    drop_orphans,
    flag_has_parent,
    count_orphans_by_key,
    find_orphans,
    require_parents,
)

KEY = ForeignKey(("shop", "till"), "tills", ("shop_id", "till_no"))


@pytest.fixture
def child(frame):
    rows = [
        (1, "a", 1),
        (2, "a", 1),
        (3, "a", 2),
        (4, "a", 2),
        (5, "a", None),
        (6, "b", 1),
    ]
    return frame("id int, shop string, till int", rows)


@pytest.fixture
def parent(frame):
    return frame(
        "shop_id string, till_no double",
        [("a", 1.0), ("a", 1.0), ("a", 2.5), ("a", None)],
    )


@pytest.mark.parametrize("parent_is_larger", [False, True])
def test_drop_orphans_and_find_orphans_are_complementary(
    child, parent, parent_is_larger
):
    foreign_key = ForeignKey(
        KEY.columns, KEY.parent, KEY.parent_columns, parent_is_larger
    )
    assert collect_sorted_rows(drop_orphans(child, parent, foreign_key)) == [
        (1, "a", 1),
        (2, "a", 1),
    ]
    assert collect_sorted_rows(find_orphans(child, parent, foreign_key), "id") == [
        (3,),
        (4,),
        (5,),
        (6,),
    ]


def test_flag_has_parent_returns_each_row_once(child, parent):
    flags = collect_sorted_rows(
        flag_has_parent(child, parent, KEY, "found"), "id", "found"
    )
    assert flags == [(row_id, row_id <= 2) for row_id in range(1, 7)]


def test_counts_orphans_by_key(child, parent):
    assert collect_sorted_rows(count_orphans_by_key(child, parent, KEY)) == [
        ("a", 2, 2),
        ("a", None, 1),
        ("b", 1, 1),
    ]


def test_require_parents_raises_on_orphans_and_returns_valid_input(child, parent):
    with pytest.raises(ForeignKeyViolation, match="shop,till: 4 rows") as exc_info:
        require_parents(child, parent, KEY)
    assert exc_info.value.n_invalid == 4
    valid_df = child.filter("id <= 2")
    assert require_parents(valid_df, parent, KEY) is valid_df


def test_cascade_drops_children_of_orphans_and_rejects_cycles(frame, child, parent):
    tables = {
        "notes": frame("id int", [(1,), (3,), (7,)]),
        "shifts": child,
        "tills": parent,
    }
    foreign_keys = {"notes": [ForeignKey(("id",), "shifts")], "shifts": [KEY]}
    valid_tables = cascade_drop_orphans(tables, foreign_keys)
    assert collect_sorted_rows(valid_tables["notes"]) == [(1,)]
    assert valid_tables["tills"] is parent
    with pytest.raises(CycleError):
        cascade_drop_orphans(
            tables,
            {**foreign_keys, "tills": [ForeignKey(("till_no",), "notes", ("id",))]},
        )
