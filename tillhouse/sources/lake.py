"""A data lake that stores the Bronze, Silver and Gold layers as Parquet tables under one root folder."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.frames import LazyTables, Tables
from tillhouse.operators.standardize import require_schema
from tillhouse.schema import CORRUPT_RECORD, SALES, STAR_TABLES, TEXT
from tillhouse.sources import files
from tillhouse.sources.parquet import read_raw_star, read_table, write_table
from tillhouse.sources.scratch import create_scratch_folder

BRONZE, SILVER, GOLD = LAYERS = ("bronze", "silver", "gold")
QUARANTINE = "quarantine"
REPORTS = "reports"


class IncompleteLayerError(RuntimeError):
    """Raised when accessing a layer whose last build did not complete."""


def _get_layer_schema(layer: str, name: str) -> StructType:
    table = STAR_TABLES[name]
    return {
        BRONZE: table.bronze_schema.add(CORRUPT_RECORD, TEXT),
        SILVER: table.silver_schema,
        GOLD: table.gold_schema,
    }[layer]


class Lake:
    """Tables stored under `<root>/<layer>/<table>`, with a `_STATE` file tracking each layer's build status."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in scratch space."""
        return cls(spark, create_scratch_folder(spark, "lake"))

    def path(self, zone: str, name: str) -> str:
        """Return the path of a table in a layer or in another zone, such as the quarantine."""
        return f"{self.root}/{zone}/{name}"

    def write(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Validate the schema, overwrite the table and return it as read back from storage.

        The tables of a finished layer must stay consistent, so they can be overwritten only within `building`.
        """
        if self.is_finished(layer):
            raise FileExistsError(
                f"{self.path(layer, name)} is part of a finished layer"
            )
        write_table(
            require_schema(df, _get_layer_schema(layer, name)),
            self.path(layer, name),
            compact=name == SALES.name,
        )
        return self._read_table(layer, name)

    def read(self, layer: str) -> Tables:
        """Return the five tables of a finished layer."""
        if not self.is_finished(layer):
            raise IncompleteLayerError(f"{self.root} has no finished {layer} layer")
        return LazyTables(STAR_TABLES, partial(self._read_table, layer))

    def _read_table(self, layer: str, name: str) -> DataFrame:
        return read_table(
            self.spark, self.path(layer, name), _get_layer_schema(layer, name)
        )

    def _state(self, layer: str) -> tuple[str, str]:
        status, _, details = (
            files.read_text(self.spark, self.path(layer, "_STATE")) or ""
        ).partition("\n")
        return status, details

    def _set_state(self, layer: str, status: str, details: str = "") -> None:
        files.write_text(self.spark, self.path(layer, "_STATE"), f"{status}\n{details}")

    def _mark_unfinished(self, layers: Sequence[str]) -> None:
        for layer in reversed(layers):
            if files.exists(self.spark, self.path(layer, "_STATE")):
                self._set_state(layer, "unfinished")

    def settings(self, layer: str) -> str | None:
        """Return the layer's build settings, or None if it isn't finished."""
        status, build_settings = self._state(layer)
        return build_settings if status == "finished" else None

    def is_finished(self, layer: str, settings: str | None = None) -> bool:
        """Return whether the layer's build completed and, if `settings` is given, used those settings."""
        build_settings = self.settings(layer)
        return build_settings is not None and settings in (None, build_settings)

    @contextmanager
    def building(self, layer: str, settings: str = "") -> Iterator[None]:
        """Wrap the writes to a layer and mark it finished only if all of them succeed.

        The layer and all downstream layers are marked unfinished before anything is written.
        """
        self._mark_unfinished(LAYERS[LAYERS.index(layer) :])
        yield
        self._set_state(layer, "finished", settings)

    def amend_silver(
        self,
        tables: Tables,
        rejected: Tables | None = None,
        settings: str | None = None,
    ) -> None:
        """Overwrite selected tables in a finished Silver layer and its quarantine, and invalidate Gold.

        The new data may derive from the existing tables, so it is all staged before any table is overwritten.
        If the run fails after that, `finish_amendment` resumes from the staged data.
        """
        if not self.is_finished(SILVER):
            raise IncompleteLayerError(f"{self.root} has no finished {SILVER} layer")
        settings = self.settings(SILVER) if settings is None else settings
        updates = {
            f"{SILVER}/{name}": require_schema(df, _get_layer_schema(SILVER, name))
            for name, df in tables.items()
        }
        updates |= {f"{QUARANTINE}/{name}": df for name, df in (rejected or {}).items()}
        with files.staging_folder(self.spark, self.root) as staging:
            for table, df in updates.items():
                df.write.parquet(self.path(staging, table))
            self._mark_unfinished([GOLD])
            manifest = {
                "staging": staging,
                "tables": list(updates),
                "settings": settings,
            }
            self._set_state(SILVER, "amending", json.dumps(manifest))
            self.finish_amendment()

    def finish_amendment(self) -> None:
        """Commit the tables staged by `amend_silver`, if any are pending."""
        status, details = self._state(SILVER)
        if status == "amending":
            manifest = json.loads(details)
            for table in manifest["tables"]:
                write_table(
                    self.spark.read.parquet(self.path(manifest["staging"], table)),
                    f"{self.root}/{table}",
                )
            self._set_state(SILVER, "finished", manifest["settings"])


def open_bronze(spark: SparkSession, folder: str) -> Tables:
    """Read the five raw tables from a finished Bronze layer, falling back to raw Parquet exports."""
    lake = Lake(spark, folder)
    return (
        lake.read(BRONZE) if lake.is_finished(BRONZE) else read_raw_star(spark, folder)
    )
