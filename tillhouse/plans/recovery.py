"""Reprocess quarantined sales and claims when their missing product arrives in a later product list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, zeroifnull

from tillhouse.functions.arithmetic import sum_or_zero
from tillhouse.operators.frames import Tables, create_local_dataframe, union_all
from tillhouse.operators.integrity import require_parents
from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.operators.medians import exact_median
from tillhouse.plans import features
from tillhouse.plans.cleaning import enforce_foreign_keys, fill_gaps
from tillhouse.plans.layers import read_quarantine
from tillhouse.plans.quarantine import with_orphan_reason
from tillhouse.schema import PRODUCTS, SALES, WARRANTY, Table
from tillhouse.sources import files
from tillhouse.sources.lake import REPORTS, SILVER, Lake
from tillhouse.sources.scratch import materialize


def _recovery_log_path(lake: Lake, table: Table) -> str:
    return lake.path(REPORTS, f"late_{table.name}")


def _read_recovered_ids(lake: Lake, table: Table) -> DataFrame:
    """Read the IDs of rows added to the table by recovery runs."""
    path = _recovery_log_path(lake, table)
    schema = f"{table.id_column} string"
    if not files.exists(lake.spark, path):
        return create_local_dataframe(lake.spark, [], schema)
    return lake.spark.read.schema(schema).parquet(path).distinct()


def _prepare_late_products(
    lake: Lake, incoming: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Return valid incoming products not yet in Silver, imputed with the initial build's median.

    That median included orphaned products. Prices already imputed with it don't change its value.
    """
    silver = lake.read(SILVER)
    original_products = silver["products"].join(
        _read_recovered_ids(lake, PRODUCTS), "product_id", "left_anti"
    )
    median_source = union_all(
        [original_products, quarantined.filter(col("reason").startswith("orphan_"))]
    )
    new_products = incoming.select(*PRODUCTS.columns).join(
        silver["products"], "product_id", "left_anti"
    )
    imputed = fill_gaps(
        PRODUCTS, new_products, lambda _, column: exact_median(median_source, column)
    )
    return enforce_foreign_keys(PRODUCTS, imputed, silver)


def _retry_orphans(
    table: Table, quarantined: DataFrame, parents: Tables
) -> tuple[DataFrame, DataFrame]:
    """Recheck orphans' foreign keys and return (recovered Silver rows, rows still quarantined)."""
    is_orphan = col("reason").startswith("orphan_")
    revalidated = materialize(
        with_orphan_reason(table, quarantined.filter(is_orphan), parents),
        f"orphaned-{table.name}",
    )
    recovered = fill_gaps(table, revalidated.filter("reason IS NULL").drop("reason"))
    return recovered, quarantined.filter(~is_orphan).unionByName(
        revalidated.filter("reason IS NOT NULL")
    )


def recover_late_products(lake: Lake, incoming: DataFrame) -> None:
    """Insert late-arriving products into Silver, then recover their quarantined sale lines and claims.

    `incoming` must have one standardized row per product, and Silver must have been built with a
    quarantine. Bronze isn't read and existing Silver rows are unchanged. If no product is new, nothing
    is written; otherwise Gold must be rebuilt. The next run completes an interrupted recovery.
    """
    lake.finish_amendment()
    tables = dict(lake.read(SILVER))
    quarantined = read_quarantine(lake)
    late_products = materialize(
        _prepare_late_products(lake, incoming, quarantined["products"]), "late-products"
    )
    if late_products.isEmpty():
        return
    recovered = {PRODUCTS.name: late_products}
    remaining = {}
    tables[PRODUCTS.name] = tables[PRODUCTS.name].unionByName(late_products)
    for table in (SALES, WARRANTY):
        recovered[table.name], remaining[table.name] = _retry_orphans(
            table, quarantined[table.name], tables
        )
        tables[table.name] = tables[table.name].unionByName(recovered[table.name])

    changed_tables = (PRODUCTS, SALES, WARRANTY)
    for table in changed_tables:
        recovered[table.name].select(*table.key).write.mode("append").parquet(
            _recovery_log_path(lake, table)
        )
    lake.amend_silver({name: tables[name] for name in recovered}, remaining)
    silver = lake.read(SILVER)
    for table in changed_tables:
        for key in table.foreign_keys:
            require_parents(silver[table.name], silver[key.parent], key)


def recovered_totals(lake: Lake) -> DataFrame:
    """Compute the recovered line count, revenue and claim count per late-arriving product from Silver."""
    silver = lake.read(SILVER)
    late_products = silver["products"].join(
        _read_recovered_ids(lake, PRODUCTS), "product_id", "left_semi"
    )
    lines = features.with_revenue(silver["sales"], late_products)
    claims = silver["warranty"].join(
        _read_recovered_ids(lake, WARRANTY), "claim_id", "left_semi"
    )
    candidate_lines = prefilter_by_keys(silver["sales"], claims.select("sale_id"))
    claims = features.claim_features(
        claims, features.select_claimed_lines(claims, candidate_lines)
    )
    totals = (
        union_all([lines, claims])
        .groupBy("product_id")
        .agg(
            count("quantity").alias("lines_recovered"),
            sum_or_zero("total_revenue").alias("revenue_recovered"),
            count("claim_id").alias("claims_recovered"),
        )
    )
    metric_cols = [zeroifnull(name).alias(name) for name in totals.columns[1:]]
    return late_products.join(totals, "product_id", "left").select(
        "product_id", "category_id", "price", *metric_cols
    )
