"""The small star schema test dataset with synthetic sales: many valid lines and a few invalid ones."""

from pathlib import Path

from tests import small_star

N_LINES = 3000
SMALL_ROW_LIMIT = N_LINES // 10
SALES = [
    *[(f"s-{n}", "2023-01-02", "st-1", "p-1", "1") for n in range(N_LINES)],
    ("S-1 ", "2023-01-02", "st-1", "p-1", "1"),
    ("s-1", None, "st-1", "p-2", None),
    ("s-2", "2023-01-01", "st-9", "p-1", "1"),
    ("s-3", "2023-01-01", None, "p-1", "1"),
    ("x", None, "st-1", "p-4", "1"),
    *[(None, None, None, None, None)] * 2,
]


def write_exports(output_dir: Path) -> str:
    """Write the five raw exports."""
    return small_star.write_exports(output_dir, sales=SALES)
