"""A versioned Silver sales table with batch upserts and time travel."""

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lag, struct, when

from tillhouse.functions.arithmetic import sum_if, sum_or_zero
from tillhouse.operators.frames import Tables, create_local_dataframe, union_all
from tillhouse.operators.standardize import require_schema
from tillhouse.plans.corrections import (
    LINE_COLUMNS,
    LINE_KEY,
    clean_updates,
    latest_lines,
)
from tillhouse.schema import INTEGER, SALES, TEXT
from tillhouse.sources import files

_CHANGES_SCHEMA = (
    SALES.silver_schema.add("batch_no", "long")
    .add("version_no", INTEGER)
    .add("effect", TEXT)
    .add("replaced_quantity", INTEGER)
)


@dataclass(frozen=True)
class Commit:
    """A commit log entry: the version, its source batch and its data folder, if any."""

    version_no: int
    batch_no: int | None
    folder: str | None


class SalesHistory:
    """Sales stored as a full snapshot (version 0) plus the upserted lines of each later version.

    Write volume therefore scales with the batch, not the table. Rows are written to a new folder
    and become visible only once a commit file in `commits/` references it, so a failed merge never
    leaves a partially applied batch. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    @classmethod
    def create(cls, silver_sales: DataFrame, path: str) -> "SalesHistory":
        """Store a Silver sales table as version 0 of a new history."""
        history = cls(silver_sales.sparkSession, path)
        if history.commits():
            raise FileExistsError(f"{path} already holds a sales history")
        folder = f"base-{uuid.uuid4().hex}"
        require_schema(silver_sales, SALES.silver_schema).write.parquet(
            f"{path}/{folder}"
        )
        history._commit(Commit(0, None, folder))
        return history

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        log_dir = f"{self._path}/commits"
        names = [
            name
            for name in files.list_names(self._spark, log_dir)
            if name.endswith(".json")
        ]
        return [
            Commit(**json.loads(files.read_text(self._spark, f"{log_dir}/{name}")))
            for name in names
        ]

    def read(self, version_no: int | None = None) -> DataFrame:
        """Read a version, by default the latest. `last_batch` is the batch that last wrote each line."""
        commits = self._commits_up_to(version_no)
        return self._snapshot(commits).select(
            *LINE_COLUMNS, col("batch_no").alias("last_batch")
        )

    def merge(self, updates: DataFrame, dimensions: Tables) -> list[Commit]:
        """Upsert raw sale lines, one version per batch_no in ascending order, and return the new commits.

        Each batch is cleaned independently with the Silver rules. Previously merged batches are
        skipped, and a late-arriving batch never overwrites a higher-numbered one. The stored table
        is read once regardless of the number of batches.
        """
        commits = self._commits_up_to(None)
        incoming_batches = {
            row.batch_no for row in updates.select("batch_no").distinct().collect()
        }
        if None in incoming_batches:
            raise ValueError("every update needs a batch_no")
        pending_batches = sorted(
            incoming_batches - {commit.batch_no for commit in commits}
        )
        if not pending_batches:
            return []

        version_rows = list(enumerate(pending_batches, start=len(commits)))
        versions = create_local_dataframe(
            self._spark, version_rows, "version_no int, batch_no bigint"
        )
        incoming = clean_updates(updates, dimensions).join(versions, "batch_no")
        changes = _classify_changes(incoming, self._snapshot(commits))
        folder = f"changes-{uuid.uuid4().hex}"
        (
            changes.withColumn("version", col("version_no"))
            .hint("rebalance", "version")
            .write.partitionBy("version")
            .parquet(f"{self._path}/{folder}")
        )

        written = set(files.list_names(self._spark, f"{self._path}/{folder}"))
        new_commits = []
        for version_no, batch_no in version_rows:
            partition = f"version={version_no}"
            new_commits.append(
                Commit(
                    version_no,
                    batch_no,
                    f"{folder}/{partition}" if partition in written else None,
                )
            )
            self._commit(new_commits[-1])
        return new_commits

    def audit(self, products: DataFrame) -> DataFrame:
        """Return each version's inserted, changed, unchanged and total row counts, and its revenue.

        Each change records the quantity it replaced, so one scan yields the totals of all versions.
        """
        commits = self._commits_up_to(None)
        base = self._base(commits).selectExpr(
            "*", "0 AS version_no", "'loaded' AS effect"
        )
        change_totals = (
            union_all([base, self._changes(commits)])
            .groupBy("version_no", "effect", "product_id")
            .agg(
                count("*").alias("lines"),
                (F.sum("quantity") - sum_or_zero("replaced_quantity")).alias("units"),
            )
            .join(products.select("product_id", "price"), "product_id", "left")
        )
        versions = create_local_dataframe(
            self._spark,
            [(commit.version_no, commit.batch_no) for commit in commits],
            "version_no int, batch_no bigint",
        )
        counts = [
            sum_if(col("effect") == change_type, "lines").alias(f"n_{change_type}")
            for change_type in ("loaded", "inserted", "changed", "unchanged")
        ]
        cumulative_window = Window.orderBy("version_no")
        return (
            union_all([versions, change_totals])
            .groupBy("version_no")
            .agg(
                F.max("batch_no").alias("batch_no"),
                *counts,
                sum_or_zero(expr("units * price")).alias("added_revenue"),
            )
            .withColumn(
                "n_rows", F.sum(expr("n_loaded + n_inserted")).over(cumulative_window)
            )
            .withColumn("revenue", F.sum("added_revenue").over(cumulative_window))
            .drop("n_loaded", "added_revenue")
        )

    def _commit(self, commit: Commit) -> None:
        path = f"{self._path}/commits/{commit.version_no:010d}.json"
        files.write_text_atomically(self._spark, path, json.dumps(asdict(commit)))

    def _commits_up_to(self, version_no: int | None) -> list[Commit]:
        commits = self.commits()
        if not commits:
            raise FileNotFoundError(f"{self._path} holds no sales history")
        if version_no is None:
            return commits
        if not 0 <= version_no < len(commits):
            raise LookupError(
                f"no version {version_no}; the latest is {len(commits) - 1}"
            )
        return commits[: version_no + 1]

    def _base(self, commits: list[Commit]) -> DataFrame:
        return self._spark.read.schema(SALES.silver_schema).parquet(
            f"{self._path}/{commits[0].folder}"
        )

    def _changes(self, commits: list[Commit]) -> DataFrame:
        folders = [
            f"{self._path}/{commit.folder}" for commit in commits[1:] if commit.folder
        ]
        if not folders:
            return create_local_dataframe(self._spark, [], _CHANGES_SCHEMA)
        return self._spark.read.schema(_CHANGES_SCHEMA).parquet(*folders)

    def _snapshot(self, commits: list[Commit]) -> DataFrame:
        latest = latest_lines(
            self._changes(commits).select(*LINE_COLUMNS, "batch_no"), LINE_KEY
        )
        return union_all(
            [latest, self._base(commits).join(latest, LINE_KEY, "left_anti")]
        )


def _classify_changes(incoming: DataFrame, current: DataFrame) -> DataFrame:
    """Drop stale updates and classify the rest against the previous row with the same key."""
    line = struct(*LINE_COLUMNS)
    stored = current.join(incoming, LINE_KEY, "left_semi").select(
        *LINE_KEY, line.alias("_stored"), col("batch_no").alias("_stored_batch")
    )
    key_window = Window.partitionBy(*LINE_KEY).orderBy("batch_no")
    previous = col("_replaced")
    change_type = (
        when(previous.isNull(), "inserted")
        .when(previous == line, "unchanged")
        .otherwise("changed")
    )
    return (
        incoming.join(stored, LINE_KEY, "left")
        .filter("_stored_batch IS NULL OR batch_no > _stored_batch")
        .withColumn("_replaced", coalesce(lag(line).over(key_window), "_stored"))
        .withColumns({"effect": change_type, "replaced_quantity": previous["quantity"]})
        .select(*_CHANGES_SCHEMA.names)
    )
