"""A star schema dataset small enough to verify by hand. All rows and data quality issues are synthetic."""

import csv
from pathlib import Path

from tests.helpers import write_parquet
from tillhouse.schema import STAR_TABLES

ROWS = {
    "category": [
        ("cat-1", "Phone "),
        ("cat-2", "TABLET"),
        (None, "Audio"),
        ("cat-4", "Desk"),
    ],
    "products": [
        ("p-1", "Alpha", "cat-1", "2021-03-01", "1000.0"),
        ("p-2", "Beta", "cat-2", "15-06-2022", "USD 2000.0"),
        ("P-2 ", " beta", "cat-2", "2022-06-15", "2000.0"),
        ("p-3", None, "cat-1", None, None),
        ("p-4", "Gamma", "cat-3", "2020-01-01", "400.0"),
        ("p-5", "Delta", None, "2020-01-01", "600.0"),
        (None, "Eps", "cat-1", "2020-01-01", "10.0"),
    ],
    "stores": [
        ("st-1", "Main", "Paris", "France"),
        ("st-2", None, "Rome", " Italy "),
        ("st-3", "X", "Oslo", None),
        (None, "Y", "Lyon", "France"),
        ("ST-1", "main", "paris", "FRANCE"),
    ],
    "sales": [
        ("s-1", "2023-01-01", "st-1", "p-1", "2"),
        ("s-1", "2023-01-01", "st-1", "p-2", "1"),
        ("s-2", "05-01-2023", "st-2", "p-2", "-1"),
        ("s-3", "2023-01-20", "st-1", "p-3", None),
        ("s-4", None, "st-3", "p-1", "1"),
        ("S-4 ", None, "st-3", "p-1", "1"),
        ("s-5", "2023-01-08", "st-9", "p-1", "1"),
        ("s-6", "2023-01-08", "st-1", "p-4", "3"),
        (None, "2023-01-08", "st-1", "p-1", "1"),
    ],
    "warranty": [
        ("c-1", "2023-02-01", "s-2", "Fixed"),
        ("C-1", "2023-02-01", "s-2", "fixed"),
        ("c-2", "2023-01-01", "s-1", None),
        ("c-3", None, "s-3", "Open"),
        ("c-4", "2023-05-01", "s-6", "Open"),
        ("c-5", "2023-05-01", None, "Open"),
    ],
}


def write_exports(output_dir: Path, **overrides: list[tuple]) -> str:
    """Write the tables as raw Parquet exports. Keyword arguments override the rows of the named tables."""
    output_dir.mkdir(exist_ok=True)
    for name, rows in {**ROWS, **overrides}.items():
        write_parquet(
            output_dir / f"raw_{name}.parquet", STAR_TABLES[name].bronze_schema, rows
        )
    return str(output_dir)


def write_csv_exports(output_dir: Path) -> str:
    """Write the tables as spreadsheet-style CSV files with capitalized headers and CRLF line endings."""
    output_dir.mkdir(exist_ok=True)
    for name, rows in ROWS.items():
        with open(output_dir / f"{name}.csv", "w", newline="") as file:
            csv.writer(file).writerows(
                [[column.title() for column in STAR_TABLES[name].columns], *rows]
            )
    return str(output_dir)
