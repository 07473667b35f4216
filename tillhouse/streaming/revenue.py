"""Incrementally maintain revenue totals when new rows can supersede previously counted sale lines.

A streaming sum cannot retract rows. Instead, Spark's keyed state stores the versions of every line and
emits only those for keys updated in the micro-batch. The best version of each key is selected before
and after the batch; the old one is retracted from the totals and the new one is added. Results are
therefore independent of arrival order and batching, and shuffle size scales with the micro-batch
rather than the full history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    current_timestamp,
    inline,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import WEEK_DAYS
from tillhouse.operators.dedupe import deduplicate_within_batches
from tillhouse.operators.frames import Tables, union_all
from tillhouse.operators.joins import prefilter_by_keys, lookup_join
from tillhouse.operators.time_series import with_calendar_aggregates
from tillhouse.plans import features
from tillhouse.plans.cleaning import fill_gaps
from tillhouse.plans.corrections import (
    LINE_KEY,
    clean_each_batch,
    keyed_lines,
    latest_lines,
)
from tillhouse.schema import SALES, TOTAL_AMOUNT
from tillhouse.streaming.runner import StreamJob

_AMOUNT_TYPE = TOTAL_AMOUNT.simpleString()
_DAILY_SCHEMA = f"sale_date date, n_lines bigint, daily_revenue {_AMOUNT_TYPE}, rolling_7_day_revenue {_AMOUNT_TYPE}"
_RANKING_SCHEMA = (
    f"store_id string, store_region string, total_store_revenue {_AMOUNT_TYPE}, rank_by_region int, "
    "rank_before int, n_lines bigint"
)
_BEFORE_FIRST_EPOCH = -1


def _prepare_arrivals(raw_lines: DataFrame, *batch_cols: str) -> DataFrame:
    """Deduplicate keyed lines within each micro-batch to limit hot-key state, and add the batch timestamp.

    In a streaming query, `current_timestamp()` is the micro-batch timestamp and is stable across replays.
    """
    order_cols = [name for name in SALES.columns if name not in LINE_KEY]
    deduped_df = deduplicate_within_batches(
        keyed_lines(raw_lines), [*LINE_KEY, *batch_cols], order_cols
    )
    return deduped_df.withColumn("arrived", current_timestamp())


def _get_updated_key_versions(stream_df: DataFrame) -> DataFrame:
    """Return each key updated in the current micro-batch with all its accumulated `versions`."""
    value_cols = [name for name in stream_df.columns if name not in LINE_KEY]
    # Repartition first: map-side aggregation would sort a whole input split and shuffle bulky single-row sets.
    return (
        stream_df.repartition(*LINE_KEY)
        .groupBy(*LINE_KEY)
        .agg(collect_set(struct(*value_cols)).alias("versions"))
        .filter("array_contains(versions.arrived, current_timestamp())")
    )


def _build_signed_candidates(stream_df: DataFrame) -> DataFrame:
    """Return candidate versions of each updated key, with `sign` -1 before the micro-batch and 1 after it."""
    return (
        _get_updated_key_versions(stream_df)
        .select(*LINE_KEY, inline("versions"))
        .selectExpr(
            *stream_df.columns,
            "explode(IF(arrived = current_timestamp(), array(1), array(-1, 1))) AS sign",
        )
        .drop("arrived")
    )


def _select_best_candidates(stream_df: DataFrame) -> DataFrame:
    """Select the first candidate per key and sign in ascending order, nulls last.

    Candidates are defined as in `_build_signed_candidates`. A key's versions are already in one array,
    so comparing them needs no extra shuffle.
    """
    value_cols = [
        name for name in stream_df.columns if name not in (*LINE_KEY, "arrived")
    ]
    sort_key = ", ".join(
        f"v.{name} IS NULL AS no_{name}, v.{name} AS {name}" for name in value_cols
    )
    candidates_expr = (
        "filter(versions, v -> sign > 0 OR v.arrived <> current_timestamp())"
    )
    return (
        _get_updated_key_versions(stream_df)
        .selectExpr("*", "explode(array(-1, 1)) AS sign")
        .selectExpr(
            "*",
            f"inline(slice(sort_array(transform({candidates_expr}, v -> struct({sort_key}))), 1, 1))",
        )
        .select(*LINE_KEY, *value_cols, "sign")
    )


def _with_initial_lines(candidates: DataFrame, initial_lines: DataFrame) -> DataFrame:
    """Add initial lines with matching keys as candidates both before and after the micro-batch."""
    keys = candidates.select(*LINE_KEY)
    matched_lines = prefilter_by_keys(initial_lines, keys).join(
        keys, LINE_KEY, "left_semi"
    )
    return union_all(
        [candidates, matched_lines.selectExpr("*", "explode(array(-1, 1)) AS sign")]
    )


def _update_totals(
    totals: DataFrame, signed_lines: DataFrame, products: DataFrame, by: str
) -> DataFrame:
    """Apply signed lines to the (`by`, n_lines, total_revenue) totals, dropping groups with no lines left."""
    deltas = features.with_revenue(signed_lines, products).selectExpr(
        by,
        "sign AS n_lines",
        "IF(sign > 0, total_revenue, -total_revenue) AS total_revenue",
    )
    return (
        totals.unionByName(deltas)
        .groupBy(by)
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("total_revenue").alias("total_revenue"),
        )
        .filter("n_lines > 0")
    )


class DailyRevenueJob(StreamJob):
    """Maintain daily and rolling seven-day revenue, matching a batch run over all rows received so far."""

    def start(self, raw_sales: DataFrame, dimensions: Tables) -> StreamingQuery:
        """Start the query on a raw sales stream, validated against static Silver products and stores."""
        candidates = _select_best_candidates(_prepare_arrivals(raw_sales))
        candidate_log = self._epoch_table("contenders", candidates.schema)
        snapshots = self._epoch_table("daily", _DAILY_SCHEMA)

        def process_batch(batch_df: DataFrame, epoch: int) -> None:
            # Lines with unknown products are dropped later by the price join.
            lines = fill_gaps(SALES, candidate_log.write(epoch, batch_df))
            signed_lines = lookup_join(
                lines, dimensions["stores"].select("store_id"), "store_id", "left_semi"
            )
            previous_totals = snapshots.latest(before=epoch).selectExpr(
                "sale_date", "n_lines", "daily_revenue AS total_revenue"
            )
            totals = _update_totals(
                previous_totals, signed_lines, dimensions["products"], by="sale_date"
            )
            daily_totals = totals.filter("sale_date IS NOT NULL").withColumnRenamed(
                "total_revenue", "daily_revenue"
            )
            rolling_aggs = {"rolling_7_day_revenue": F.sum("daily_revenue")}
            snapshots.write(
                epoch,
                with_calendar_aggregates(
                    daily_totals, rolling_aggs, "sale_date", 1 - WEEK_DAYS, 0
                ),
            )

        return self._launch(
            candidates.writeStream.outputMode("update").foreachBatch(process_batch),
            large_state=True,
        )

    def daily_revenue(self) -> DataFrame:
        """Return daily revenue as of the latest micro-batch."""
        return self._epoch_table("daily", _DAILY_SCHEMA).latest()


class StoreRankingJob(StreamJob):
    """Maintain store revenue and regional ranks as corrections arrive.

    The highest `batch_no` takes precedence, regardless of arrival order.
    """

    def start(self, raw_updates: DataFrame, silver: Tables) -> StreamingQuery:
        """Start the query on a raw sales update stream, using the stored Silver sales, products and stores.

        Only updates are kept in state. Silver sales are snapshotted on the first run, and each
        micro-batch scans that snapshot for the keys it updates.
        """
        initial_snapshot = self._epoch_table(
            "opening_lines", silver["sales"].select(*SALES.columns).schema
        )
        if not initial_snapshot.is_written(_BEFORE_FIRST_EPOCH):
            initial_snapshot.write(_BEFORE_FIRST_EPOCH, silver["sales"])
        candidates = _build_signed_candidates(
            _prepare_arrivals(raw_updates, "batch_no")
        )
        candidate_log = self._epoch_table("contenders", candidates.schema)
        snapshots = self._epoch_table("ranking", _RANKING_SCHEMA)

        def rank_by_revenue(totals: DataFrame) -> DataFrame:
            totals = totals.withColumnRenamed("total_revenue", "total_store_revenue")
            return features.rank_stores(silver["stores"], totals)

        def process_batch(batch_df: DataFrame, epoch: int) -> None:
            versions = _with_initial_lines(
                candidate_log.write(epoch, batch_df), initial_snapshot.latest()
            )
            cleaned_versions = clean_each_batch(versions, silver, ["sign", "batch_no"])
            previous_ranking = snapshots.latest(before=epoch)
            totals = _update_totals(
                previous_ranking.selectExpr(
                    "store_id", "n_lines", "total_store_revenue AS total_revenue"
                ),
                latest_lines(cleaned_versions, [*LINE_KEY, "sign"]),
                silver["products"],
                by="store_id",
            )
            initial_ranks = previous_ranking.select("store_id", "rank_before")
            snapshots.write(
                epoch, rank_by_revenue(totals).join(initial_ranks, "store_id", "left")
            )

        if not snapshots.is_written(_BEFORE_FIRST_EPOCH):
            totals = (
                features.with_revenue(silver["sales"], silver["products"])
                .groupBy("store_id")
                .agg(
                    count("*").alias("n_lines"),
                    F.sum("total_revenue").alias("total_revenue"),
                )
            )
            snapshots.write(
                _BEFORE_FIRST_EPOCH,
                rank_by_revenue(totals).withColumn(
                    "rank_before", col("rank_by_region")
                ),
            )
        return self._launch(
            candidates.writeStream.outputMode("update").foreachBatch(process_batch),
            large_state=True,
        )

    def ranking(self) -> DataFrame:
        """Return each store's revenue and rank as of the latest micro-batch, along with its initial rank."""
        return self._epoch_table("ranking", _RANKING_SCHEMA).latest().drop("n_lines")
