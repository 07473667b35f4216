"""Ingest sales files from the landing folder into Bronze exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.frames import union_all
from tillhouse.plans.landing import check_headers, parse_feed, store_parsed
from tillhouse.schema import SALES
from tillhouse.sources.landing_folder import number_lines
from tillhouse.streaming.epochs import EpochTable
from tillhouse.streaming.runner import StreamJob

_POSITION_SCHEMA = "file_name string, line_no bigint"


class BronzeSalesJob(StreamJob):
    """Write valid records to Bronze and quarantine corrupt records. Rejected files are skipped."""

    def start(self, landing_stream: DataFrame) -> StreamingQuery:
        """Start the query on a stream from `watch_landing_folder`. A file never spans micro-batches."""

        def process_batch(batch_df: DataFrame, epoch: int) -> None:
            lines = number_lines(batch_df)
            parsed_df = parse_feed(lines, check_headers(lines), SALES).persist()
            try:
                store_parsed(
                    parsed_df,
                    self._bronze.folder(epoch),
                    self._quarantine.folder(epoch),
                )
            finally:
                parsed_df.unpersist()

        return self._launch(landing_stream.writeStream.foreachBatch(process_batch))

    def bronze(self) -> DataFrame:
        """Return the valid records ingested so far, with file name and line number."""
        return self._bronze.all_epochs().drop("epoch")

    def quarantine(self) -> DataFrame:
        """Return the corrupt records quarantined so far, with file name and line number."""
        return self._quarantine.all_epochs().drop("epoch")

    def loaded_files(self) -> DataFrame:
        """Count valid records, corrupt records and distinct sale IDs for each file with stored records."""
        return (
            union_all([self.bronze(), self.quarantine()])
            .groupBy("file_name")
            .agg(
                count_if(isnull("corrupt_record")).alias("n_good"),
                count("corrupt_record").alias("n_corrupt"),
                count_distinct("sale_id").alias("n_sale_ids"),
            )
        )

    @property
    def _bronze(self) -> EpochTable:
        return self._epoch_table(
            "bronze", f"{_POSITION_SCHEMA}, {SALES.bronze_schema.toDDL()}"
        )

    @property
    def _quarantine(self) -> EpochTable:
        return self._epoch_table(
            "quarantine", f"{_POSITION_SCHEMA}, corrupt_record string"
        )
