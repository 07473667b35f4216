"""The rules that turn Bronze rows into Silver rows. Nothing here runs a job."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame

from tillhouse.operators.dedupe import deduplicate_by_key
from tillhouse.operators.frames import LazyTables, Tables
from tillhouse.operators.integrity import cascade_drop_orphans, drop_orphans
from tillhouse.operators.joins import aggregate_matching_keys
from tillhouse.operators.medians import exact_median
from tillhouse.operators.missing import fill_missing, flag_missing, require_values
from tillhouse.operators.standardize import standardize
from tillhouse.schema import FOREIGN_KEYS, SALES, STAR_TABLES, WARRANTY, Table

Median = Callable[[DataFrame, str], Column]

# Lines that are narrowed from the start needn't be narrowed again before the claims meet them.
_SMALL_PARENT_FOREIGN_KEYS = {
    name: [replace(key, parent_is_larger=False) for key in keys]
    for name, keys in FOREIGN_KEYS.items()
}


def standard_form(table: Table, raw: DataFrame) -> DataFrame:
    """Every row, under the table's declared columns and types."""
    return standardize(raw, table.columns).selectExpr(*table.columns)


def deduplicate(
    table: Table, standardized: DataFrame, count_as: str | None = None
) -> DataFrame:
    """Drop rows that lack a required value, then keep the smallest row of every key."""
    return deduplicate_by_key(
        require_values(standardized, table.required), table.key, count_as=count_as
    )


def fill_gaps(
    table: Table, rows: DataFrame, median: Median = exact_median
) -> DataFrame:
    """Flag missing values, then fill those that have a default or take the median."""
    medians = {name: median(rows, name) for name in table.median_filled}
    return fill_missing(flag_missing(rows, table.flags), {**table.defaults, **medians})


def enforce_foreign_keys(table: Table, rows: DataFrame, parents: Tables) -> DataFrame:
    """Drop the rows that lack any of their parents."""
    for key in table.foreign_keys:
        rows = drop_orphans(rows, parents[key.parent], key)
    return rows


def _apply_rule(
    rule: Callable[[Table, DataFrame], DataFrame], before: Tables
) -> Tables:
    return LazyTables(STAR_TABLES, lambda name: rule(STAR_TABLES[name], before[name]))


class Cleaning:
    """The five tables after each step from Bronze to Silver.

    The order of the steps is part of the rules. A repeat is discarded before foreign keys are
    checked, so it never replaces an orphan, and orphaned products still count toward the median.

    Attributes:
        standardized: Every Bronze row, with standard names and types.
        deduplicated: One row per key.
        filled: The same rows with gaps flagged and filled.
        silver: Those whose parents are in Silver too.
    """

    def __init__(self, bronze: Tables, only_ids: Tables | None = None):
        self._bronze = bronze
        self._only_ids = only_ids or {}
        self.standardized = _apply_rule(standard_form, bronze)
        self.deduplicated = _apply_rule(self._deduplicate, self.standardized)
        self.filled = _apply_rule(fill_gaps, self.deduplicated)
        self.silver = cascade_drop_orphans(
            self.filled,
            (
                _SMALL_PARENT_FOREIGN_KEYS
                if SALES.name in self._only_ids
                else FOREIGN_KEYS
            ),
        )

    def narrowed_to(self, ids: DataFrame) -> "Cleaning":
        """The same cleaning with only the lines whose sale_id, or product_id, is in a table of such ids.

        Either is part of a line's key, so the other rows can be dropped even before deduplication.
        A table of claim_ids narrows the claims instead.
        """
        table = WARRANTY if ids.columns == list(WARRANTY.key) else SALES
        return Cleaning(self._bronze, {table.name: ids})

    def of_claimed_sales(self) -> "Cleaning":
        """The cleaning without the sales that no claim names. All claims come out the same."""
        return self.narrowed_to(
            self.standardized["warranty"].select("sale_id").distinct()
        )

    def _deduplicate(self, table: Table, standardized: DataFrame) -> DataFrame:
        if table.name in self._only_ids:
            return aggregate_matching_keys(
                standardized, self._only_ids[table.name], partial(deduplicate, table)
            )
        return deduplicate(table, standardized)
