"""Gold table access for reports and models, either read from storage or derived from raw exports."""

from abc import ABC, abstractmethod
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillhouse.functions.dates import years_since
from tillhouse.operators.joins import lookup_join
from tillhouse.plans import features
from tillhouse.plans.cleaning import Cleaning
from tillhouse.schema import SALES, STORES
from tillhouse.sources.lake import GOLD, Lake, open_bronze

# Default reporting date for jobs. It is never derived from the system clock.
DEFAULT_AS_OF = date(2024, 12, 31)


def _split_attributes(attributes: tuple[str, ...]) -> tuple[list[str], list[str]]:
    """Split attributes into (product columns, store columns), skipping those already in sales."""
    dimension_cols = [name for name in attributes if name not in SALES.columns]
    store_cols = [
        name
        for name in dimension_cols
        if name in STORES.columns or name == "store_region"
    ]
    return [name for name in dimension_cols if name not in store_cols], store_cols


class Warehouse(ABC):
    """The five Gold tables, and narrower views of them that are cheaper to compute.

    Attributes:
        category, products, stores, sales, warranty: The Gold tables.
        claims: Like `warranty`, but may omit `claim_pct_per_product`.
        filed_claims: Claims with their Silver columns. May include claims whose sale was dropped.
        located_stores: Like `stores`, but may omit revenue and rank.
    """

    category: DataFrame
    products: DataFrame
    stores: DataFrame
    sales: DataFrame
    warranty: DataFrame
    claims: DataFrame
    filed_claims: DataFrame
    located_stores: DataFrame

    @abstractmethod
    def lines(self, *attributes: str) -> DataFrame:
        """Return sale lines with `total_revenue` and the given product or store columns."""

    @abstractmethod
    def lines_before_product_join(self) -> DataFrame:
        """Return sale lines, possibly including orphans that a join to `products` will drop."""

    def lines_with(self, facts: DataFrame, *attributes: str) -> DataFrame:
        """Left join `lines` to `facts`, which must have at most one row per sale line."""
        return self.lines(*attributes).join(facts, list(SALES.key), "left")

    def of_claimed_sales(self) -> "Warehouse":
        """Return a warehouse with the same `claims` that may skip unclaimed sales as an optimization."""
        return self

    def product_totals(
        self, *group_cols: Column | str, **measures: Column
    ) -> DataFrame:
        """Return n_lines, units, revenue, `measures` and all product columns per product and group.

        Lines are pre-aggregated before the product join, so even a high-volume product contributes
        one row per group to the join and needs only one price multiplication.
        """
        measures = {"n_lines": count("*"), "units": F.sum("quantity"), **measures}
        return (
            self.lines_before_product_join()
            .groupBy("product_id", *group_cols)
            .agg(*[measure.alias(name) for name, measure in measures.items()])
            .join(self.products, "product_id")
            .withColumn("revenue", expr("units * price"))
        )


class StoredWarehouse(Warehouse):
    """A lake's completed Gold layer. If `as_of` is given, product ages are recomputed for that date."""

    def __init__(self, lake: Lake, as_of: date | None = None):
        gold = lake.read(GOLD)
        self.category = gold["category"]
        self.products = gold["products"]
        if as_of:
            self.products = self.products.withColumn(
                "product_age_yrs", years_since("launch_date", as_of)
            )
        self.stores = self.located_stores = gold["stores"]
        self.sales = gold["sales"]
        self.warranty = self.claims = self.filed_claims = gold["warranty"]

    def lines(self, *attributes: str) -> DataFrame:
        product_cols, store_cols = _split_attributes(attributes)
        lines = self.sales
        if store_cols:
            lines = lookup_join(
                lines, self.stores.select("store_id", *store_cols), "store_id"
            )
        if product_cols:
            lines = lookup_join(
                lines, self.products.select("product_id", *product_cols), "product_id"
            )
        return lines

    def lines_before_product_join(self) -> DataFrame:
        return self.sales


class DerivedWarehouse(Warehouse):
    """Gold tables as lazy views over Bronze, so a report computes only what it reads.

    Lookup joins also enforce the foreign keys, which avoids joining the fact tables to each parent
    table twice.
    """

    def __init__(self, cleaning: Cleaning, as_of: date = DEFAULT_AS_OF):
        self._cleaning = cleaning
        self._as_of = as_of

    @cached_property
    def category(self) -> DataFrame:
        return self._cleaning.silver["category"]

    @cached_property
    def products(self) -> DataFrame:
        return features.product_features(self._cleaning.silver["products"], self._as_of)

    @cached_property
    def stores(self) -> DataFrame:
        return features.store_features(self._cleaning.silver["stores"], self.lines())

    @cached_property
    def located_stores(self) -> DataFrame:
        return features.with_region(self._cleaning.silver["stores"])

    @cached_property
    def sales(self) -> DataFrame:
        return features.sale_features(
            self.lines(), self._cleaning.standardized["sales"]
        )

    @cached_property
    def warranty(self) -> DataFrame:
        return features.with_claim_percentage(self.claims, self.product_totals())

    @cached_property
    def claims(self) -> DataFrame:
        # Check the product foreign key only on the small subset of lines with a claim.
        claimed_lines = features.select_claimed_lines(
            self.filed_claims, self.lines_before_product_join()
        )
        valid_lines = lookup_join(
            claimed_lines, self.products.select("product_id"), "product_id", "left_semi"
        )
        return features.claim_features(self.filed_claims, valid_lines)

    @cached_property
    def filed_claims(self) -> DataFrame:
        return self._cleaning.filled["warranty"]

    def lines(self, *attributes: str) -> DataFrame:
        product_cols, store_cols = _split_attributes(attributes)
        return features.with_revenue(
            self._in_known_stores(store_cols), self.products, *product_cols
        )

    def lines_with(self, facts: DataFrame, *attributes: str) -> DataFrame:
        # Join facts before products, while lines are still partitioned by key, to avoid a shuffle.
        product_cols, store_cols = _split_attributes(attributes)
        lines = self._in_known_stores(store_cols).join(facts, list(SALES.key), "left")
        return features.with_revenue(lines, self.products, *product_cols)

    def of_claimed_sales(self) -> Warehouse:
        return DerivedWarehouse(self._cleaning.of_claimed_sales(), self._as_of)

    def lines_before_product_join(self) -> DataFrame:
        return self._in_known_stores([])

    def _in_known_stores(self, attributes: list[str]) -> DataFrame:
        lookup = self.located_stores.select("store_id", *attributes)
        return lookup_join(self._cleaning.filled["sales"], lookup, "store_id")


def open_warehouse(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> Warehouse:
    """Open a lake's completed Gold layer, or derive one from Bronze or raw Parquet exports.

    `as_of` is the reference date for product ages. If omitted, a stored layer keeps its original one.
    """
    lake = Lake(spark, folder)
    if lake.is_finished(GOLD):
        return StoredWarehouse(lake, as_of)
    return DerivedWarehouse(
        Cleaning(open_bronze(spark, folder)), as_of or DEFAULT_AS_OF
    )
