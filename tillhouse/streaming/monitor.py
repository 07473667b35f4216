"""Monitor incoming sales per store to identify sources of data quality errors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, greatest, isnull
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.frames import Tables
from tillhouse.operators.integrity import flag_has_parent
from tillhouse.operators.missing import any_missing
from tillhouse.operators.standardize import standardize
from tillhouse.schema import SALES
from tillhouse.streaming.runner import StreamJob

_COUNTS_SCHEMA = (
    "store_id string, known_store boolean, n_rows bigint, n_null_key bigint, n_no_date bigint, "
    "n_no_quantity bigint, n_unknown_product bigint, n_faulty bigint"
)


def count_errors_by_store(raw_sales: DataFrame, dimensions: Tables) -> DataFrame:
    """Count total rows and rows failing each quality check per store. Supports batch and streaming input."""
    product_fk, store_fk = SALES.foreign_keys
    sales = standardize(raw_sales, SALES.columns)
    sales = flag_has_parent(sales, dimensions["products"], product_fk, "known_product")
    sales = flag_has_parent(sales, dimensions["stores"], store_fk, "known_store")
    error_conditions = {
        "n_null_key": any_missing(SALES.required),
        "n_no_date": isnull("sale_date"),
        "n_no_quantity": isnull("quantity"),
        "n_unknown_product": expr("product_id IS NOT NULL AND NOT known_product"),
    }
    error_conditions["n_faulty"] = greatest(*error_conditions.values())
    return sales.groupBy("store_id", "known_store").agg(
        count("*").alias("n_rows"),
        *[count_if(cond).alias(name) for name, cond in error_conditions.items()]
    )


class QualityMonitorJob(StreamJob):
    """Maintain running `count_errors_by_store` totals, including duplicate and late-arriving rows."""

    def start(self, raw_sales: DataFrame, dimensions: Tables) -> StreamingQuery:
        """Start the query on a raw sales stream, validated against static Silver products and stores."""
        snapshots = self._epoch_table("counts", _COUNTS_SCHEMA)
        writer = count_errors_by_store(raw_sales, dimensions).writeStream.outputMode(
            "complete"
        )
        return self._launch(
            writer.foreachBatch(
                lambda batch_df, epoch: snapshots.write(epoch, batch_df)
            )
        )

    def counts(self) -> DataFrame:
        """Return the counts as of the latest micro-batch."""
        return self._epoch_table("counts", _COUNTS_SCHEMA).latest()
