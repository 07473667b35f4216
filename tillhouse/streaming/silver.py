"""Clean and deduplicate streaming sale lines for the Silver layer."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.dedupe import deduplicate_stream
from tillhouse.operators.frames import Tables
from tillhouse.plans.cleaning import enforce_foreign_keys, fill_gaps
from tillhouse.plans.corrections import LINE_KEY, keyed_lines
from tillhouse.schema import SALES
from tillhouse.streaming.runner import StreamJob


class SilverSalesJob(StreamJob):
    """Append the first valid record received for each (sale_id, product_id) to a Silver table.

    Duplicates can arrive arbitrarily late, so there is no watermark and all keys remain in state.
    """

    def start(self, raw_sales: DataFrame, dimensions: Tables) -> StreamingQuery:
        """Start the query on a raw sales stream, validated against static Silver products and stores."""
        valid_lines = enforce_foreign_keys(SALES, keyed_lines(raw_sales), dimensions)
        cleaned_lines = fill_gaps(SALES, deduplicate_stream(valid_lines, LINE_KEY))
        writer = cleaned_lines.writeStream.format("parquet").option(
            "path", self._path("sales")
        )
        return self._launch(writer, large_state=True)

    def sales(self) -> DataFrame:
        """Return all sale lines written to Silver so far."""
        return self.spark.read.schema(SALES.silver_schema).parquet(self._path("sales"))
