"""Data quality profiling for star schemas."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillhouse.operators.frames import Tables, union_all, union_labelled
from tillhouse.operators.integrity import ForeignKey, count_orphans_by_key
from tillhouse.operators.profile import (
    ALL_COLUMNS,
    estimate_column_statistics,
    find_key_conflicts,
    profile_tables,
)
from tillhouse.schema import FOREIGN_KEYS, STAR_TABLES, Table


class ValidationFailed(ValueError):
    """Raised when cleaned tables still contain violations that cleaning should have removed."""


def profile_star(tables: Tables) -> DataFrame:
    """Count nulls, duplicate rows, duplicate IDs and invalid foreign keys in the five retail tables.

    Only source columns are profiled, so profiles of different layers can be compared row by row. IDs
    are single columns here, so null IDs are covered by the per-column null counts.
    """
    profile = profile_tables(
        {
            name: tables[name].select(*table.columns)
            for name, table in STAR_TABLES.items()
        },
        {name: [table.id_column] for name, table in STAR_TABLES.items()},
        FOREIGN_KEYS,
    )
    return profile.filter("check_name <> 'null_pks'")


def require_clean(profile: DataFrame) -> None:
    """Raise `ValidationFailed` if a `profile_star` result shows a Silver constraint violation.

    Null dates, cities and category names are allowed, as are duplicate IDs in tables with a
    composite key.
    """

    def is_enforced(table: Table, check_name: str, column_name: str) -> bool:
        if check_name == "nulls":
            return column_name in (*table.required, *table.defaults)
        if check_name == "duplicate_pks":
            return table.key == (column_name,)
        return check_name in ("duplicate_rows", "invalid_fk")

    violations = [
        f"{table_name} {check_name}:{column_name}={count}"
        for table_name, check_name, column_name, count in profile.collect()
        if count > 0 and is_enforced(STAR_TABLES[table_name], check_name, column_name)
    ]
    if violations:
        raise ValidationFailed("; ".join(sorted(violations)))


def profile_schema(
    tables: Tables,
    primary_keys: Mapping[str, Sequence[str]],
    foreign_keys: Mapping[str, Sequence[ForeignKey]],
) -> DataFrame:
    """Profile any set of tables as stored. Primary keys may be composite and are reported as '*'."""
    is_primary_key_check = col("check_name").isin("duplicate_pks", "null_pks")
    return profile_tables(tables, primary_keys, foreign_keys).withColumn(
        "column_name",
        when(is_primary_key_check, ALL_COLUMNS).otherwise(col("column_name")),
    )


def estimate_star_profile(tables: Tables) -> DataFrame:
    """Compute a lightweight profile for routine runs: exact null counts and approximate distinct counts."""
    return union_labelled(
        {name: estimate_column_statistics(tables[name]) for name in STAR_TABLES},
        "table_name",
    )


def find_orphan_values(tables: Tables) -> DataFrame:
    """Return each orphaned foreign key value with its row count, so it can be fixed at the source."""
    return union_all(
        count_orphans_by_key(
            tables[name], tables[foreign_key.parent], foreign_key
        ).select(
            lit(name).alias("table_name"),
            lit(foreign_key.label).alias("column_name"),
            col(foreign_key.label).alias("key_value"),
            "n_rows",
        )
        for name, table in STAR_TABLES.items()
        for foreign_key in table.foreign_keys
    )


def find_duplicate_keys(tables: Tables) -> DataFrame:
    """Find duplicate keys in all tables. `n_versions` is 1 for exact duplicates and higher for conflicts."""
    conflicts = {
        name: find_key_conflicts(tables[name], table.key).withColumnsRenamed(
            dict(zip(table.key, ["key_value", "second_key"], strict=False))
        )
        for name, table in STAR_TABLES.items()
    }
    return union_labelled(conflicts, "table_name").select(
        "table_name",
        "key_value",
        "second_key",
        "n_rows",
        "n_versions",
        "differing_columns",
    )
