"""Estimate the revenue uplift of promotions against a no-promotion baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    sequence,
    sqrt,
    transform,
    trunc,
    when,
)

from tillhouse.functions.arithmetic import as_double, ratio, sum_if
from tillhouse.models.trading_days import category_days, peak_days, trading_days
from tillhouse.operators.frames import union_all
from tillhouse.plans.paid_prices import with_standardized_lists
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.scratch import materialize

# Number of days after a promotion in which pulled-forward demand lowers sales.
POST_PROMOTION_DAYS = 7
# Unaffected days within this many days of a promotion are the controls for its baseline revenue.
CONTROL_DAYS = 28

_PROMOTION_KEYS = ["promotion_start", "promotion_end"]
_ROLES = ("promotion", "aftermath", "control")


def _assign_roles(days: DataFrame) -> DataFrame:
    """Label each promotion's days as promotion, aftermath or control, with weekday factors as `exposure`."""
    by_date = Window.orderBy("sale_date")
    day = col("sale_date")
    is_promoted = col("promoted")
    last_promoted_day = F.max(when(is_promoted, day)).over(
        by_date.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_promotion_start = is_promoted & ~col("days_since").eqNullSafe(1)
    role = when(is_promoted, "promotion").when(
        col("days_since") <= POST_PROMOTION_DAYS, "aftermath"
    )
    labelled_days = (
        days.withColumn("days_since", datediff(day, last_promoted_day))
        .withColumn(
            "promotion_start", F.max(when(is_promotion_start, day)).over(by_date)
        )
        .withColumn(
            "promotion_end",
            F.max(when(is_promoted, day)).over(Window.partitionBy("promotion_start")),
        )
        .withColumnRenamed("weekday_factor", "exposure")
        .select(
            *_PROMOTION_KEYS,
            "sale_date",
            "exposure",
            role.otherwise("control").alias("role"),
        )
    )
    affected_days = labelled_days.filter("role <> 'control'")
    candidate_dates = sequence(
        date_sub("promotion_start", CONTROL_DAYS),
        date_add("promotion_end", CONTROL_DAYS),
    )
    control_days = (
        affected_days.filter("sale_date = promotion_start")
        .select(*_PROMOTION_KEYS, explode(candidate_dates).alias("sale_date"))
        .join(
            labelled_days.filter("role = 'control'").drop(*_PROMOTION_KEYS), "sale_date"
        )
    )
    return affected_days.unionByName(control_days)


def _sum_for_role(role: str, column: str) -> Column:
    return sum_if(col("role") == role, column)


def _standard_error() -> Column:
    """Return the standard error of net uplift, combining the variance of the affected days and the baseline."""
    residual_sum_squares = greatest(
        expr("control_squares - usual_revenue * control_revenue"), lit(0.0)
    )
    daily_variance = ratio(residual_sum_squares, col("n_controls") - 1)
    affected_days = expr("promotion_days + aftermath_days")
    return sqrt(
        daily_variance * affected_days * (1 + ratio(affected_days, "control_days"))
    )


def _compute_uplift(
    roles: DataFrame, daily_revenue: DataFrame, promotion_keys: list[str], *by: str
) -> DataFrame:
    """Compute uplift by comparing each role's revenue with control revenue per unit of exposure.

    `daily_revenue` holds the rows of `roles` that have revenue, broken down by the `by` columns.
    """
    exposure = roles.groupBy(*promotion_keys).agg(
        *[_sum_for_role(role, "exposure").alias(f"{role}_days") for role in _ROLES],
        count_if(col("role") == "control").alias("n_controls"),
    )
    return (
        daily_revenue.withColumn("revenue", as_double("revenue"))
        .withColumn("square", ratio(F.pow("revenue", 2), "exposure"))
        .groupBy(*promotion_keys, *by)
        .agg(
            *[
                _sum_for_role(role, "revenue").alias(f"{role}_revenue")
                for role in _ROLES
            ],
            _sum_for_role("control", "square").alias("control_squares"),
        )
        .join(exposure, promotion_keys)
        .withColumn("usual_revenue", ratio("control_revenue", "control_days"))
        .withColumn("standard_error", _standard_error())
        .selectExpr(
            *promotion_keys,
            *by,
            "promotion_revenue",
            "usual_revenue * promotion_days AS expected_revenue",
            "promotion_revenue - expected_revenue AS gross_uplift",
            "usual_revenue * aftermath_days - aftermath_revenue AS brought_forward",
            "gross_uplift - brought_forward AS net_uplift",
            "standard_error",
        )
    )


def promotion_impact(
    warehouse: Warehouse, promotion_days: DataFrame | None = None
) -> DataFrame:
    """Estimate revenue uplift per promotion and category, net of the post-promotion dip.

    A promotion is a run of consecutive dates in the `sale_date` column of `promotion_days`.
    If no calendar is given, promotions are inferred from chain-wide peaks in receipt counts. This
    misses unsuccessful promotions and includes unrelated peaks, so treat the result as an upper bound.

    Expected revenue comes from control days before and after the promotion, which cancels out trend
    and seasonality, and is adjusted for day of week. A `net_uplift` below twice its `standard_error`
    may be due to chance.
    """
    daily_revenue = materialize(category_days(warehouse), "category-days")
    days = materialize(trading_days(daily_revenue), "trading-days")
    promoted_days = (
        peak_days(warehouse, days) if promotion_days is None else promotion_days
    )
    flagged_days = materialize(
        promoted_days.select("sale_date", lit(True).alias("promoted")).distinct(),
        "promoted",
    )
    # Use a full join so that a non-trading day, which has no weekday factor, doesn't split a promotion.
    calendar = days.join(flagged_days, "sale_date", "full").fillna({"promoted": False})
    roles = materialize(_assign_roles(calendar), "promotion-days")
    return _compute_uplift(
        roles, roles.join(daily_revenue, "sale_date"), _PROMOTION_KEYS, "category_id"
    )


def _aggregate_daily_offer_sales(lines: DataFrame, offers: DataFrame) -> DataFrame:
    """Aggregate daily line counts and revenue for each offer's products and stores around its dates.

    Adding month to the join key limits fan-out: a best-seller's lines match only offers from the same period.
    """
    lines = lines.withColumn("month", trunc("sale_date", "month"))
    months = array_distinct(transform("watched", lambda day: trunc(day, "month")))
    offers = offers.select(
        "promotion_id", "store_ids", "product_ids", explode(months).alias("month")
    )
    by_product = offers.select(
        "promotion_id", "month", "store_ids", explode("product_ids").alias("product_id")
    )
    by_store = offers.filter("product_ids IS NULL").selectExpr(
        "promotion_id", "month", "explode(store_ids) AS store_id"
    )
    matched_lines = [
        lines.join(by_product, ["product_id", "month"]).filter(
            "nvl(array_contains(store_ids, store_id), true)"
        ),
        lines.join(by_store, ["store_id", "month"]),
    ]
    return (
        union_all(matched_lines)
        .groupBy("promotion_id", "sale_date")
        .agg(count("*").alias("covered_lines"), F.sum("total_revenue").alias("revenue"))
    )


def offer_impact(warehouse: Warehouse, calendar: DataFrame) -> DataFrame:
    """Compute the `promotion_impact` metrics for each promotion that targets specific stores or products.

    Targeted sales are assumed to scale with the count of all other lines on the same day, which
    controls for day of week, seasonality and chain-wide promotions. Revenue is at list prices, so the
    uplift is incremental demand before discount costs. Drafts without a valid date range are excluded.
    """
    start = col("start_date")
    end = col("end_date")
    day = col("sale_date")
    offers = (
        with_standardized_lists(calendar)
        .filter(
            "start_date <= end_date AND (store_ids IS NOT NULL OR product_ids IS NOT NULL)"
        )
        .withColumn(
            "watched",
            sequence(date_sub(start, CONTROL_DAYS), date_add(end, CONTROL_DAYS)),
        )
    )
    lines = materialize(
        warehouse.lines().select(
            "sale_date", "store_id", "product_id", "total_revenue"
        ),
        "lines",
    )
    role = when(day.between(start, end), "promotion").when(
        day.between(end, end + POST_PROMOTION_DAYS), "aftermath"
    )
    promotion_keys = ["promotion_id", "start_date", "end_date"]
    roles = materialize(
        offers.select(*promotion_keys, explode("watched").alias("sale_date"))
        .join(
            lines.groupBy("sale_date").agg(count("*").alias("chain_lines")),
            "sale_date",
            "left",
        )
        .join(
            _aggregate_daily_offer_sales(lines, offers),
            ["promotion_id", "sale_date"],
            "left",
        )
        .select(
            *promotion_keys,
            role.when(isnotnull("chain_lines"), "control").alias("role"),
            expr("chain_lines - zeroifnull(covered_lines) AS exposure"),
            "revenue",
        ),
        "offer-days",
    )
    return _compute_uplift(roles, roles, promotion_keys)
