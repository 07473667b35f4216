"""Base class for configuring and starting streaming jobs."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.session import session_settings, resolve_settings
from tillhouse.streaming.epochs import EpochTable

# Unbounded state must be stored on disk. Changelog checkpointing uploads only the state changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """Base class holding a streaming job's output location, checkpoint and trigger settings.

    Restarting a job with the same folder resumes from its checkpoint.

    Attributes:
        folder: Root folder for the job's tables and checkpoint. Must be accessible to all executors.
        interval: Trigger interval, such as '1 minute'. If unset, the job processes the available
            data and stops.
        state_partitions: Number of state store partitions. Defaults to the session's number of
            shuffle partitions and cannot be changed after the first run.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    state_partitions: int | None = None

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def _epoch_table(self, name: str, schema: StructType | str) -> EpochTable:
        return EpochTable(self.spark, self._path(name), schema)

    def _launch(
        self, writer: DataStreamWriter, large_state: bool = False
    ) -> StreamingQuery:
        """Start the query with temporary session settings. The query keeps its own copy of them."""
        settings = resolve_settings(
            self.spark, _ROCKSDB_STATE_SETTINGS if large_state else {}
        )
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with session_settings(self.spark, settings):
            return (
                writer.option("checkpointLocation", self._path("checkpoint"))
                .trigger(**trigger_options)
                .start()
            )
