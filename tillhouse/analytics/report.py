"""The five standing business questions, answered in one long table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.analytics.products import product_age_performance
from tillhouse.analytics.revenue import category_revenue, aggregate_product_metrics
from tillhouse.analytics.stores import store_vs_region
from tillhouse.analytics.trends import daily_revenue_trend
from tillhouse.analytics.warranty import early_failure_risk
from tillhouse.functions.arithmetic import as_double
from tillhouse.operators.frames import union_labelled
from tillhouse.plans.warehouse import Warehouse
from tillhouse.schema import UNKNOWN
from tillhouse.sources.scratch import materialize


def _unpivot_metrics(answer: DataFrame, key: str, metrics: list[str]) -> DataFrame:
    subject = coalesce(col(key).cast("string"), lit(UNKNOWN)).alias("subject")
    values = [as_double(name).alias(name) for name in metrics]
    return answer.select(subject, *values).unpivot(
        "subject", metrics, "metric", "metric_value"
    )


def business_report(
    warehouse: Warehouse, region: str, start: date, end: date
) -> DataFrame:
    """Rows of (question, subject, metric, metric_value) on categories, stores, age, risk and trend.

    Three of the answers start from the sales of each product. Those are added up once, in a job.
    """
    per_product = materialize(aggregate_product_metrics(warehouse), "product-figures")
    answers = {
        "category_revenue": _unpivot_metrics(
            category_revenue(warehouse, per_product),
            "category_id",
            ["total_revenue", "avg_txn_revenue", "revenue_volatility"],
        ),
        "store_vs_region": _unpivot_metrics(
            store_vs_region(warehouse, region),
            "store_id",
            ["total_store_revenue", "rank_by_region", "revenue_vs_region_avg"],
        ),
        "product_age_performance": _unpivot_metrics(
            product_age_performance(warehouse, per_product),
            "product_age_yrs",
            ["total_revenue", "units_sold", "num_products"],
        ),
        "early_failure_risk": _unpivot_metrics(
            early_failure_risk(warehouse, per_product),
            "product_id",
            ["units_sold", "early_failures", "avg_days_to_claim", "early_failure_rate"],
        ),
        "daily_revenue_trend": _unpivot_metrics(
            daily_revenue_trend(warehouse, start, end),
            "sale_date",
            ["daily_revenue", "rolling_7_day_revenue"],
        ),
    }
    return union_labelled(answers, "question")
