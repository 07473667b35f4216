"""Measure the quality of any table. Each report is a DataFrame, to be stored or compared."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    format_string,
    hll_sketch_estimate,
    inline,
    isnull,
    least,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.names import quoted, text_literal
from tillhouse.functions.sketches import distinct_sketch
from tillhouse.operators.dedupe import count_copies
from tillhouse.operators.frames import Tables, estimated_bytes, union_all
from tillhouse.operators.integrity import ForeignKey
from tillhouse.operators.joins import is_broadcastable
from tillhouse.operators.key_filter import might_match
from tillhouse.operators.missing import require_values
from tillhouse.operators.totals import plain_totals, totals_by_key
from tillhouse.sources.scratch import materialize

ALL_COLUMNS = "*"
CHECK_KEYS = ["table_name", "check_name", "column_name"]
PROFILE_SCHEMA = "table_name string, check_name string, column_name string, n bigint"

# For each (table, check, column), the SQL for what one group of equal rows adds to its count.
_Checks = dict[tuple[str, str, str], str]
# A table and some of its columns, and for each such key the tables that refer to it.
_Key = tuple[str, tuple[str, ...]]
_References = Mapping[_Key, Sequence[tuple[str, ForeignKey]]]


def _aggregate_checks(groups: DataFrame, checks: _Checks) -> DataFrame:
    """Add up all checks in a single pass, and return a row for each."""
    results = ", ".join(
        f"{', '.join(map(text_literal, check))}, coalesce(sum({share}), 0)"
        for check, share in checks.items()
    )
    return groups.selectExpr(
        f"stack({len(checks)}, {results}) AS ({', '.join(CHECK_KEYS)}, n)"
    )


def _any_null(columns: Sequence[str]) -> str:
    return " OR ".join(f"{quoted(name)} IS NULL" for name in columns)


def _check_rows(name: str, rows: DataFrame, maybe_repeated: Column) -> DataFrame:
    """Count rows, nulls and repeated rows. Only rows that meet the condition are shuffled and compared."""
    columns = [quoted(column) for column in rows.columns]
    gaps = {f"_null_{number}": isnull(column) for number, column in enumerate(columns)}
    groups = (
        rows.select(when(maybe_repeated, struct(*columns)), *gaps.values())
        .toDF("_row", *gaps)
        .transform(count_copies, "_copies")
    )
    checks = {
        (name, "rows", ALL_COLUMNS): "_copies",
        (name, "duplicate_rows", ALL_COLUMNS): "IF(_row IS NULL, 0, _copies - 1)",
    }
    for column, gap in zip(rows.columns, gaps, strict=True):
        checks[name, "nulls", column] = f"IF({gap}, _copies, 0)"
    return _aggregate_checks(groups, checks)


def _row_hash_bit(columns: Sequence[str]) -> str:
    """SQL for one of 64 bits. Equal rows set the same one, so rows that set as many as they number all differ."""
    return f"shiftleft(1L, int(xxhash64({', '.join(dict.fromkeys(columns))}) & 63))"


def _materialize_duplicate_candidates(
    groups: DataFrame, checks: _Checks, slots: Sequence[str]
) -> tuple[DataFrame, _Checks]:
    """Store the key values whose rows may not all differ, with the others merged, and restate the checks for that."""
    doubtful = "_marks <> 0 AND bit_count(_marks) < _in_0"
    shares = {check: f"_share_{number}" for number, check in enumerate(checks)}
    merged = groups.groupBy(
        *[
            expr(f"IF({doubtful}, {name}, NULL)").alias(name)
            for name in ("_key", *slots)
        ]
    ).agg(*[expr(f"sum({checks[check]}) AS {name}") for check, name in shares.items()])
    return materialize(merged, "doubtful-keys"), shares


def _check_keys(
    tables: Tables, references: _References, primary: Sequence[_Key]
) -> tuple[DataFrame, dict[str, Column]]:
    """Check all keys and the references to them by counting, per key value, its rows in each table.

    A table is scanned once for all its keys. They share one set of columns, a few for each type.
    Only the primary key of the largest table is counted apart, if that table doesn't fit a broadcast.
    Also returns, for each large table with a primary key, a condition that all its repeated rows meet.
    """
    narrowed: dict[str, tuple[int, dict[str, Column]]] = {}
    slots: dict[tuple[str, int], str] = {}
    emitted, checks = defaultdict(list), {}
    for key_no, ((name, key), children) in enumerate(references.items()):
        holders = [
            (name, key),
            *[(child, reference.columns) for child, reference in children],
        ]
        stacked = union_all(
            tables[holder].select(*map(quoted, columns)).toDF(*key)
            for holder, columns in holders
        )
        types = [data_type for _, data_type in stacked.dtypes]
        used = [
            slots.setdefault((kind, types[:n].count(kind)), f"_{len(slots)}")
            for n, kind in enumerate(types)
        ]
        for number, (holder, columns) in enumerate(holders):
            emitted[holder].append(
                (key_no, number, dict(zip(used, map(quoted, columns), strict=True)))
            )

        if (name, key) in primary:
            checks[name, "duplicate_pks", ",".join(key)] = (
                f"IF(_key = {key_no}, greatest(_in_0 - 1, 0), 0)"
            )
            checks[name, "null_pks", ",".join(key)] = (
                f"IF(_key = {key_no} AND ({_any_null(used)}), _in_0, 0)"
            )
            if not is_broadcastable(tables[name]):
                in_slots = zip(used, key, types, strict=True)
                narrowed[name] = key_no, {
                    slot: col(quoted(column)).cast(kind)
                    for slot, column, kind in in_slots
                }
        has_no_parent = f"_key = {key_no} AND (_in_0 = 0 OR {_any_null(used)})"
        for number, (child, reference) in enumerate(children, start=1):
            checks[child, "invalid_fk", reference.label] = (
                f"IF({has_no_parent}, _in_{number}, 0)"
            )

    def key_values(holder: str, entries: Sequence[tuple]) -> DataFrame:
        cells = []
        mark = _row_hash_bit(
            [column for _, _, columns in emitted[holder] for column in columns.values()]
        )
        for key_no, number, columns in entries:
            values = [
                f"CAST({columns.get(slot, 'NULL')} AS {kind})"
                for (kind, _), slot in slots.items()
            ]
            is_marked = (
                number == 0 and holder in narrowed and narrowed[holder][0] == key_no
            )
            cells += [str(key_no), str(number), mark if is_marked else "0L", *values]
        rows = tables[holder].selectExpr(f"stack({len(entries)}, {', '.join(cells)})")
        return rows.toDF("_key", "_holder", "_marks", *slots.values())

    most_holders = 1 + max(map(len, references.values()))
    counts = {
        f"_in_{number}": expr(f"bigint(_holder = {number})")
        for number in range(most_holders)
    }

    def values_of(key_nos: set[int]) -> DataFrame:
        wanted = {
            holder: [entry for entry in entries if entry[0] in key_nos]
            for holder, entries in emitted.items()
        }
        return union_all(
            key_values(holder, wanted[holder]) for holder in wanted if wanted[holder]
        ).withColumns(counts)

    by = ["_key", *slots.values()]
    parts = []
    remaining = set(range(len(references)))
    if narrowed:
        # Packing costs time for every row, so it pays only for the key that has the most values.
        largest = max(narrowed, key=lambda name: estimated_bytes(tables[name]))
        own_key = {narrowed[largest][0]}
        parts.append(
            totals_by_key(
                values_of(own_key), by, list(counts), ["_marks"], source=tables[largest]
            )
        )
        remaining -= own_key
    if remaining:
        parts.append(plain_totals(values_of(remaining), by, list(counts), ["_marks"]))
    groups = union_all(parts)
    if narrowed:
        groups, checks = _materialize_duplicate_candidates(
            groups, checks, list(slots.values())
        )
    maybe_repeated = {}
    for name, (key_no, key_columns) in narrowed.items():
        doubtful = groups.filter(f"_key = {key_no}").select(*key_columns)
        maybe_repeated[name] = might_match(
            doubtful, doubtful.count(), list(key_columns.values())
        )
    return _aggregate_checks(groups, checks), maybe_repeated


def profile_tables(
    tables: Tables,
    primary_keys: Mapping[str, Sequence[str]],
    foreign_keys: Mapping[str, Sequence[ForeignKey]],
    other_parents: Tables | None = None,
) -> DataFrame:
    """Count the faults of related tables, zeros included, as rows of `PROFILE_SCHEMA`.

    The checks are `rows`, `nulls` for each column, `duplicate_rows`, `duplicate_pks` and
    `null_pks` for a primary key, and `invalid_fk` for each foreign key. A duplicate is every row
    after the first of its kind, and null equals null. Everything is an aggregation and nothing a
    join, so neither a large parent nor a hot key needs special care.

    If a large table has a primary key, the keys are checked at once, in a job. That shows which few
    rows can be repeated at all, and only those are shuffled whole.

    Args:
        primary_keys: The key columns of each table that has any.
        foreign_keys: The references of each table that has any.
        other_parents: Tables that are referred to but not profiled themselves.
    """
    primary = [(name, tuple(key)) for name, key in primary_keys.items() if key]
    references = defaultdict(list, {key: [] for key in primary})
    for child, keys in foreign_keys.items():
        for key in keys:
            references[key.parent, key.parent_columns or key.columns].append(
                (child, key)
            )

    related = {**(other_parents or {}), **tables}
    key_report, maybe_repeated = (
        _check_keys(related, references, primary) if references else (None, {})
    )
    reports = [
        _check_rows(name, rows, maybe_repeated.get(name, lit(True)))
        for name, rows in tables.items()
    ]
    return union_all([*reports, key_report] if references else reports)


def profile_table(
    rows: DataFrame,
    primary_key: Sequence[str] = (),
    foreign_keys: Sequence[ForeignKey] = (),
    parents: Tables | None = None,
) -> DataFrame:
    """The checks of `profile_tables` for a single table, as (check_name, column_name, n)."""
    profile = profile_tables({"": rows}, {"": primary_key}, {"": foreign_keys}, parents)
    return profile.drop("table_name")


def compare_profiles(before: DataFrame, after: DataFrame) -> DataFrame:
    """Put two profiles side by side, as n_before, n_after and their difference."""
    return (
        before.withColumnRenamed("n", "n_before")
        .join(after.withColumnRenamed("n", "n_after"), CHECK_KEYS, "full")
        .withColumn("difference", col("n_after") - col("n_before"))
    )


def verdicts(profile: DataFrame, by: Sequence[str] = ("table_name",)) -> DataFrame:
    """WARNING or ALL CLEAR for each table of a profile, with the findings that caused it."""
    is_finding = (col("check_name") != "rows") & (col("n") > 0)
    finding = when(
        is_finding, format_string("%s:%s=%s", "check_name", "column_name", "n")
    )
    return profile.groupBy(*by).agg(
        when(count(finding) > 0, "WARNING").otherwise("ALL CLEAR").alias("status"),
        count(finding).cast("int").alias("n_findings"),
        array_join(sort_array(collect_list(finding)), ",").alias("findings"),
    )


def find_key_conflicts(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Each complete key that occurs more than once, and the columns its rows disagree in.

    Returns the key, n_rows, n_versions (distinct rows) and differing_columns (comma-separated).
    """

    def differs(name: str) -> Column:
        value = quoted(name)
        return expr(
            f"min({value}) <> max({value}) OR count({value}) BETWEEN 1 AND count(*) - 1"
        )

    others = sorted(set(rows.columns) - set(key))
    differing = concat_ws(",", *[when(differs(name), name) for name in others])
    return (
        count_copies(require_values(rows, key), "_copies")
        .groupBy(*map(quoted, key))
        .agg(
            F.sum("_copies").alias("n_rows"),
            count("*").alias("n_versions"),
            differing.alias("differing_columns"),
        )
        .filter("n_rows > 1")
    )


def column_statistics(rows: DataFrame) -> DataFrame:
    """Exact n_rows, n_null, n_distinct and n_chars for every column of a table of text."""
    columns = [quoted(name) for name in rows.columns]
    value, copies = col("value"), col("copies")
    per_column = (
        count_copies(
            rows.select(posexplode(array(*columns)).alias("position", "value"))
        )
        .groupBy("position")
        .agg(
            F.sum(copies).alias("n_rows"),
            F.sum(when(value.isNull(), copies)).alias("n_null"),
            count(value).alias("n_distinct"),
            F.sum(length(value) * copies).alias("n_chars"),
        )
    )
    names = rows.sparkSession.range(1).select(
        posexplode(lit(rows.columns)).alias("position", "column_name")
    )
    return names.join(per_column, "position", "left").drop("position").fillna(0)


def estimate_column_statistics(rows: DataFrame) -> DataFrame:
    """Exact n_rows and n_null and an estimated distinct count per column, without shuffling rows."""

    def measures(name: str) -> Column:
        value = col(quoted(name))
        estimate = hll_sketch_estimate(distinct_sketch(value))
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            (count("*") - count(value)).alias("n_null"),
            least(estimate, count(value)).alias("approx_distinct"),
        )

    return rows.agg(array(*map(measures, rows.columns)).alias("all")).select(
        inline("all")
    )
