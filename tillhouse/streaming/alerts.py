"""Alert on early product failures by joining claims to sales, regardless of arrival order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, date_sub, datediff, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.dedupe import deduplicate_within_batches
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import salted_join
from tillhouse.operators.key_filter import might_match
from tillhouse.operators.missing import require_values
from tillhouse.operators.standardize import standardize
from tillhouse.plans.features import EARLY_FAILURE_DAYS
from tillhouse.schema import SALES, WARRANTY, Table
from tillhouse.streaming.runner import StreamJob

_SALE_COLUMNS = ["sale_id", "product_id", "sale_date"]
_CLAIM_COLUMNS = ["claim_id", "sale_id", "claim_date"]
_ALERTS_SCHEMA = (
    "claim_id string, sale_id string, product_id string, sale_date date, claim_date date, "
    "days_to_claim int"
)


def _prepare_join_input(
    raw_df: DataFrame, table: Table, columns: list[str]
) -> DataFrame:
    return require_values(standardize(raw_df, table.columns).select(*columns), columns)


def _select_sales(df: DataFrame) -> DataFrame:
    return df.filter("product_id IS NOT NULL").select(*_SALE_COLUMNS)


def _select_claims(df: DataFrame) -> DataFrame:
    return df.filter("claim_id IS NOT NULL").select(*_CLAIM_COLUMNS)


def _find_early_failures(
    sales: DataFrame, claims: DataFrame, n_salts: int
) -> DataFrame:
    """Return distinct early failure alerts, prefiltering by date range and join key to reduce the shuffle."""
    n_claims, min_claim_date, max_claim_date = claims.agg(
        count("*"), F.min("claim_date"), F.max("claim_date")
    ).first()
    sales = sales.filter(
        col("sale_date").between(
            date_sub(lit(min_claim_date), EARLY_FAILURE_DAYS), max_claim_date
        )
    )
    n_sales, min_sale_date, max_sale_date = sales.agg(
        count("*"), F.min("sale_date"), F.max("sale_date")
    ).first()
    claims = claims.filter(
        col("claim_date").between(
            min_sale_date, date_add(lit(max_sale_date), EARLY_FAILURE_DAYS)
        )
    )
    if n_claims <= n_sales:
        sales = sales.filter(might_match(claims.select("sale_id"), n_claims))
    else:
        claims = claims.filter(might_match(sales.select("sale_id"), n_sales))
    return (
        salted_join(sales.distinct(), claims.distinct(), ["sale_id"], n_salts)
        .select("claim_id", "sale_id", "product_id", "sale_date", "claim_date")
        .withColumn("days_to_claim", datediff("claim_date", "sale_date"))
        .filter(col("days_to_claim").between(1, EARLY_FAILURE_DAYS))
    )


@dataclass(frozen=True)
class EarlyFailureAlertJob(StreamJob):
    """Join the sales and claims streams on `sale_id`, emitting one alert per claim and product in the sale.

    Either side can arrive arbitrarily late, so all rows are retained. Few sales ever have a claim, so
    rows are appended to a Parquet log instead of being stored individually in keyed state. Each
    micro-batch is joined with itself and with the logged rows in the relevant date range.

    Attributes:
        salts: Number of salt buckets for each sale's lines. Each claim is replicated once per bucket.
    """

    salts: int = 8

    def start(self, raw_sales: DataFrame, raw_claims: DataFrame) -> StreamingQuery:
        """Start the query on the raw sales and claims streams."""
        sales = deduplicate_within_batches(
            _prepare_join_input(raw_sales, SALES, _SALE_COLUMNS), _SALE_COLUMNS
        )
        claims = deduplicate_within_batches(
            _prepare_join_input(raw_claims, WARRANTY, _CLAIM_COLUMNS), _CLAIM_COLUMNS
        )
        events = union_all([sales, claims])
        event_log = self._epoch_table("arrivals", events.schema)
        alerts = self._epoch_table("alerts", _ALERTS_SCHEMA)

        def process_batch(batch_df: DataFrame, epoch: int) -> None:
            new_events = event_log.write(epoch, batch_df)
            failure_dfs = [
                _find_early_failures(
                    _select_sales(new_events),
                    _select_claims(event_log.before(epoch + 1)),
                    self.salts,
                ),
                _find_early_failures(
                    _select_sales(event_log.before(epoch)),
                    _select_claims(new_events),
                    self.salts,
                ),
            ]
            alerts.write(
                epoch,
                union_all(failure_dfs).subtract(alerts.before(epoch).hint("merge")),
            )

        return self._launch(events.writeStream.foreachBatch(process_batch))

    def alerts(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self._epoch_table("alerts", _ALERTS_SCHEMA).all_epochs().drop("epoch")
