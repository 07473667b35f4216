"""Entry points for the streaming jobs.

Each job watches a folder for new files and stores its tables and checkpoint under `target`. Restarting
with the same target resumes from the checkpoint. `inbox` is the input folder for raw Parquet files, and
`lake` provides the completed Silver layer used to validate them. With a trigger `interval` such as
'1 minute', a job keeps running; without one, it processes the available data and stops.

Results are only valid for the product and store dimensions a job started with, so use a new target
after rebuilding the lake.
"""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.schema import SALES, SALES_UPDATES_SCHEMA, WARRANTY
from tillhouse.sources.lake import SILVER, Lake
from tillhouse.sources.landing_folder import watch_landing_folder
from tillhouse.sources.streams import watch_parquet
from tillhouse.streaming.alerts import EarlyFailureAlertJob
from tillhouse.streaming.bronze import BronzeSalesJob
from tillhouse.streaming.monitor import QualityMonitorJob
from tillhouse.streaming.revenue import DailyRevenueJob, StoreRankingJob
from tillhouse.streaming.silver import SilverSalesJob


def bronze_ingest(
    spark: SparkSession, landing: str, target: str, interval: str | None = None
) -> StreamingQuery:
    """Ingest incoming sales CSV files into Bronze exactly once, quarantining corrupt records."""
    return BronzeSalesJob(spark, target, interval).start(
        watch_landing_folder(spark, landing)
    )


def silver_sales(
    spark: SparkSession, inbox: str, lake: str, target: str, interval: str | None = None
) -> StreamingQuery:
    """Clean and deduplicate incoming sales, appending valid lines to a Silver table."""
    sales = watch_parquet(spark, inbox, SALES.bronze_schema)
    return SilverSalesJob(spark, target, interval).start(
        sales, Lake(spark, lake).read(SILVER)
    )


def daily_revenue(
    spark: SparkSession, inbox: str, lake: str, target: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily and rolling seven-day revenue, updating past days when sales arrive late."""
    sales = watch_parquet(spark, inbox, SALES.bronze_schema)
    return DailyRevenueJob(spark, target, interval).start(
        sales, Lake(spark, lake).read(SILVER)
    )


def quality_monitor(
    spark: SparkSession, inbox: str, lake: str, target: str, interval: str | None = None
) -> StreamingQuery:
    """Count invalid sales rows per store to identify sources of data quality errors."""
    sales = watch_parquet(spark, inbox, SALES.bronze_schema)
    return QualityMonitorJob(spark, target, interval).start(
        sales, Lake(spark, lake).read(SILVER)
    )


def store_ranking(
    spark: SparkSession, inbox: str, lake: str, target: str, interval: str | None = None
) -> StreamingQuery:
    """Update store revenue and regional ranks as numbered correction batches arrive."""
    updates = watch_parquet(spark, inbox, SALES_UPDATES_SCHEMA)
    return StoreRankingJob(spark, target, interval).start(
        updates, Lake(spark, lake).read(SILVER)
    )


def early_failures(
    spark: SparkSession,
    sales_inbox: str,
    claims_inbox: str,
    target: str,
    interval: str | None = None,
    salts: int = 8,
) -> StreamingQuery:
    """Emit an alert when a claim is filed less than 90 days after its sale.

    `salts` is the number of salt buckets used to spread each sale's lines across tasks.
    """
    sales = watch_parquet(spark, sales_inbox, SALES.bronze_schema)
    claims = watch_parquet(spark, claims_inbox, WARRANTY.bronze_schema)
    return EarlyFailureAlertJob(spark, target, interval, salts=salts).start(
        sales, claims
    )
