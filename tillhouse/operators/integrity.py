"""Validate and enforce foreign keys. A key containing a null never matches a parent."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit

from tillhouse.functions.arithmetic import sum_or_zero
from tillhouse.functions.names import quoted
from tillhouse.operators.frames import LazyTables, Tables
from tillhouse.operators.joins import (
    are_keys_broadcastable,
    lookup_join,
    aggregate_matching_keys,
)
from tillhouse.operators.key_filter import might_match


@dataclass(frozen=True)
class ForeignKey:
    """A reference from columns of a child table to a parent table.

    Attributes:
        parent_columns: The parent's key column names, if they differ from the child's.
        parent_is_larger: Prefilter the parent's keys to those present in the child. Useful
            when a small fact table references a large one.
    """

    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...] | None = None
    parent_is_larger: bool = False

    @property
    def label(self) -> str:
        """The key's name in reports and messages."""
        return ",".join(self.columns)


class ForeignKeyViolation(ValueError):
    """Raised when rows in a child table have no matching parent."""

    def __init__(self, key: ForeignKey, n_invalid: int):
        super().__init__(f"{key.label}: {n_invalid} rows have no match in {key.parent}")
        self.key = key
        self.n_invalid = n_invalid


def _select_parent_keys(
    child: DataFrame, parent: DataFrame, key: ForeignKey
) -> DataFrame:
    """Return the parent's distinct keys, renamed and cast to match the child's columns."""
    parent_keys = parent.select(*map(quoted, key.parent_columns or key.columns)).toDF(
        *key.columns
    )
    for name in key.columns:
        child_type = child.schema[name].dataType
        if parent_keys.schema[name].dataType != child_type:
            value = col(quoted(name))
            cast_value = value.try_cast(child_type)
            parent_keys = parent_keys.filter(cast_value == value).withColumn(
                name, cast_value
            )
    if not key.parent_is_larger:
        return parent_keys.distinct()
    child_keys = child.select(*map(quoted, key.columns))
    if are_keys_broadcastable(child_keys):
        return aggregate_matching_keys(
            parent_keys, child_keys.distinct(), lambda df: df.distinct()
        )
    # Bloom filter false positives are harmless because the join to the child is exact.
    return parent_keys.filter(might_match(child_keys)).distinct()


def _join_parent(
    child: DataFrame, parent: DataFrame, key: ForeignKey, how: str
) -> DataFrame:
    joined = lookup_join(
        child, _select_parent_keys(child, parent, key), key.columns, how
    )
    return joined.selectExpr(*map(quoted, child.columns))


def drop_orphans(child: DataFrame, parent: DataFrame, key: ForeignKey) -> DataFrame:
    """Return child rows with a matching parent. Duplicate parent keys never cause fan-out."""
    return _join_parent(child, parent, key, "left_semi")


def cascade_drop_orphans(
    tables: Tables, foreign_keys: Mapping[str, Sequence[ForeignKey]]
) -> Tables:
    """Drop orphan rows from each table, cascading to the rows that reference them.

    Raises `graphlib.CycleError` if the foreign keys form a cycle.
    """
    TopologicalSorter(
        {name: [key.parent for key in keys] for name, keys in foreign_keys.items()}
    ).prepare()

    def drop_table_orphans(name: str) -> DataFrame:
        df = tables[name]
        for key in foreign_keys.get(name, ()):
            df = drop_orphans(df, valid_tables[key.parent], key)
        return df

    valid_tables = LazyTables(tables, drop_table_orphans)
    return valid_tables


def find_orphans(child: DataFrame, parent: DataFrame, key: ForeignKey) -> DataFrame:
    """Return child rows with no matching parent, the complement of `drop_orphans`."""
    return _join_parent(child, parent, key, "left_anti")


def flag_has_parent(
    child: DataFrame, parent: DataFrame, key: ForeignKey, flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether each child row has a matching parent."""
    parent_keys = _select_parent_keys(child, parent, key).withColumn(
        flag_column, lit(True)
    )
    joined = lookup_join(child, parent_keys, key.columns, "left")
    return joined.select(
        *map(quoted, child.columns), isnotnull(quoted(flag_column)).alias(flag_column)
    )


def count_orphans_by_key(
    child: DataFrame, parent: DataFrame, key: ForeignKey
) -> DataFrame:
    """Return each unmatched foreign key value with its child row count (`n_rows`)."""
    key_counts = child.groupBy(*map(quoted, key.columns)).agg(
        count("*").alias("n_rows")
    )
    return find_orphans(key_counts, parent, key)


def require_parents(child: DataFrame, parent: DataFrame, key: ForeignKey) -> DataFrame:
    """Return the child unchanged, or raise `ForeignKeyViolation` if it has orphans. Triggers a Spark job."""
    n_invalid = (
        count_orphans_by_key(child, parent, key).agg(sum_or_zero("n_rows")).first()[0]
    )
    if n_invalid:
        raise ForeignKeyViolation(key, n_invalid)
    return child
