"""Entry points for the models.

Each takes a Spark session and a folder containing either a data lake with a completed Gold layer or
raw Parquet exports. The default cutoffs hold out the end of 2024 so that predictions can be
compared with actuals; each predictive model logs its score against its baseline.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.warranty import life_table
from tillhouse.models import (
    claim_risk,
    claim_volume,
    opportunities,
    promotions,
    reliability,
    segments,
)
from tillhouse.plans.paid_prices import chain_wide_days
from tillhouse.plans.warehouse import DEFAULT_AS_OF, open_warehouse
from tillhouse.schema import PROMOTIONS_SCHEMA
from tillhouse.sources import files
from tillhouse.sources.parquet import PROMOTIONS_FILE, read_table
from tillhouse.sources.scratch import materialize

logger = logging.getLogger(__name__)


def _log_score(name: str, score: DataFrame) -> None:
    metric, n_rows, model, baseline = score.first()
    logger.info(
        "%s: %s on %d held-out rows is %s, baseline %s",
        name,
        metric,
        n_rows,
        model,
        baseline,
    )


def failure_curve_fit(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Fit a Weibull time-to-failure curve per category and estimate the one-year claim probability."""
    return reliability.fit_weibull(life_table(open_warehouse(spark, folder), as_of))


def store_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stores into four segments by category mix."""
    return segments.store_segments(open_warehouse(spark, folder))


def promotion_impact(
    spark: SparkSession, folder: str, calendar: str | None = None
) -> DataFrame:
    """Estimate chain-wide promotion uplift by category, net of trend, seasonality and the post-promotion dip.

    `calendar` is the path to a marketing calendar and defaults to the one in `folder`. If there is
    none, promotions are inferred from peaks in receipt counts.
    """
    warehouse = open_warehouse(spark, folder)
    path = calendar or f"{folder}/{PROMOTIONS_FILE}"
    if calendar is None and not files.exists(spark, path):
        return promotions.promotion_impact(warehouse)
    return promotions.promotion_impact(
        warehouse, chain_wide_days(read_table(spark, path, PROMOTIONS_SCHEMA))
    )


def offer_impact(
    spark: SparkSession, folder: str, calendar: str | None = None
) -> DataFrame:
    """Estimate the revenue uplift of each promotion that targets specific stores or products.

    `calendar` is the path to a marketing calendar and defaults to the one in `folder`.
    """
    calendar_df = read_table(
        spark, calendar or f"{folder}/{PROMOTIONS_FILE}", PROMOTIONS_SCHEMA
    )
    return promotions.offer_impact(open_warehouse(spark, folder), calendar_df)


def revenue_optimization(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Return the top `k` suggestions per lever (range, bundle, price) for each store underperforming its region."""
    return opportunities.store_opportunities(open_warehouse(spark, folder), k)
