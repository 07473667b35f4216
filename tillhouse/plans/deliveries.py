"""Incremental load of late-arriving and corrected sale lines between full builds."""

from pyspark.sql import DataFrame

from tillhouse.plans.corrections import put_lines
from tillhouse.plans.history import SalesHistory
from tillhouse.plans.layouts import write_by_month
from tillhouse.sources.lake import GOLD, SILVER, Lake


def apply_deliveries(lake: Lake, updates: DataFrame, target: str) -> DataFrame:
    """Upsert raw updates into Silver sales, propagate them to Gold and return a per-month report.

    The lake itself isn't modified. The first run copies its sales to `<target>/history` (a
    `SalesHistory`) and `<target>/by_month`. Use a new target after each full build.

    Deliveries can be replayed or applied out of order, since the history determines the current
    version of each line. For the same reason, the next run completes a failed one.
    """
    silver = lake.read(SILVER)
    history_path = f"{target}/history"
    monthly_path = f"{target}/by_month"
    history = SalesHistory(lake.spark, history_path)
    if not history.commits():
        write_by_month(lake.read(GOLD)["sales"], monthly_path)
        SalesHistory.create(silver["sales"], history_path)
    history.merge(updates, silver)
    return put_lines(
        monthly_path,
        history.read().filter("last_batch IS NOT NULL"),
        silver["products"],
    )
