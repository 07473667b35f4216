"""The retail star schema: its five tables, their keys and their null-handling rules.

warranty -> sales -> stores
            sales -> products -> category
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tillhouse.operators.integrity import ForeignKey

TEXT = StringType()
DATE = DateType()
INTEGER = IntegerType()
PRICE = DecimalType(12, 2)
# Enough precision for any quantity times any price, and for sums of those amounts.
LINE_AMOUNT = DecimalType(23, 2)
TOTAL_AMOUNT = DecimalType(33, 2)

UNKNOWN = "unknown"

# Column holding the raw text of a malformed CSV record whose fields don't match the header.
CORRUPT_RECORD = "corrupt_record"


def _struct(columns: Mapping[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table's schema in each layer and its cleaning rules.

    Attributes:
        columns: Source columns with their Silver types. Deduplication keeps the smallest
            row for each key, comparing columns in this order.
        key: Primary key columns in Silver. The first is the table's ID column.
        required: Columns that must be non-null, or the row is rejected.
        flags: Maps a column to the name of its 0/1 missing-value flag.
        defaults: Maps a column to the default value used to fill its nulls.
        median_filled: Columns whose nulls are imputed with the column median.
        foreign_keys: References to other tables, in validation order.
        features: Derived columns added in Gold.
    """

    name: str
    columns: Mapping[str, DataType]
    key: tuple[str, ...]
    required: tuple[str, ...]
    flags: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    median_filled: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    features: Mapping[str, DataType] = field(default_factory=dict)

    @property
    def id_column(self) -> str:
        """The name of the table's ID column."""
        return self.key[0]

    @property
    def bronze_schema(self) -> StructType:
        """The Bronze schema: all source columns as strings."""
        return _struct(dict.fromkeys(self.columns, TEXT))

    @property
    def silver_schema(self) -> StructType:
        """The Silver schema: typed source columns plus missing-value flags."""
        return _struct({**self.columns, **dict.fromkeys(self.flags.values(), INTEGER)})

    @property
    def gold_schema(self) -> StructType:
        """The Gold schema: Silver columns plus feature columns."""
        return StructType(self.silver_schema.fields + _struct(self.features).fields)


CATEGORY = Table(
    "category",
    columns={"category_id": TEXT, "category_name": TEXT},
    key=("category_id",),
    required=("category_id",),
)

PRODUCTS = Table(
    "products",
    columns={
        "product_id": TEXT,
        "product_name": TEXT,
        "category_id": TEXT,
        "launch_date": DATE,
        "price": PRICE,
    },
    key=("product_id",),
    required=("product_id",),
    flags={"launch_date": "missing_launch_date_flag"},
    defaults={"product_name": UNKNOWN},
    median_filled=("price",),
    foreign_keys=(ForeignKey(("category_id",), "category"),),
    features={"price_bucket": TEXT, "product_age_yrs": INTEGER},
)

STORES = Table(
    "stores",
    columns={"store_id": TEXT, "store_name": TEXT, "city": TEXT, "country": TEXT},
    key=("store_id",),
    required=("store_id",),
    defaults={"store_name": UNKNOWN, "country": UNKNOWN},
    features={
        "store_region": TEXT,
        "total_store_revenue": TOTAL_AMOUNT,
        "rank_by_region": INTEGER,
    },
)

SALES = Table(
    "sales",
    columns={
        "sale_id": TEXT,
        "sale_date": DATE,
        "store_id": TEXT,
        "product_id": TEXT,
        "quantity": INTEGER,
    },
    key=("sale_id", "product_id"),
    required=("sale_id", "store_id", "product_id"),
    flags={"quantity": "quantity_missing_flag", "sale_date": "sale_date_missing_flag"},
    defaults={"quantity": 0},
    foreign_keys=(
        ForeignKey(("product_id",), "products"),
        ForeignKey(("store_id",), "stores"),
    ),
    features={
        "total_revenue": LINE_AMOUNT,
        "txn_type": TEXT,
        "rev_bucket": TEXT,
        "rolling_7_day_rev": TOTAL_AMOUNT,
    },
)

WARRANTY = Table(
    "warranty",
    columns={
        "claim_id": TEXT,
        "claim_date": DATE,
        "sale_id": TEXT,
        "repair_status": TEXT,
    },
    key=("claim_id",),
    required=("claim_id", "sale_id"),
    flags={"claim_date": "missing_claim_date_flag"},
    defaults={"repair_status": UNKNOWN},
    foreign_keys=(ForeignKey(("sale_id",), "sales", parent_is_larger=True),),
    features={
        "product_id": TEXT,
        "days_to_claim": INTEGER,
        "is_early_failure": INTEGER,
        "claim_pct_per_product": DoubleType(),
    },
)

# In dependency order: parent tables come before their children.
STAR_TABLES = {
    table.name: table for table in (CATEGORY, PRODUCTS, STORES, SALES, WARRANTY)
}
FOREIGN_KEYS = {name: table.foreign_keys for name, table in STAR_TABLES.items()}

# Late-arriving and corrected sale lines, each with the number of the batch it arrived in.
SALES_UPDATES_SCHEMA = SALES.bronze_schema.add("batch_no", LongType())

# Unparsed CSV files, one row per line.
LANDED_LINES_SCHEMA = _struct(
    {"file_name": TEXT, "line_no": LongType(), "line_text": TEXT}
)

# One row per CSV file delivery. A file may be delivered more than once.
FILE_DELIVERIES_SCHEMA = _struct({"file_name": TEXT, "delivered_on": DATE})

# The unit price charged for a sale line at the point of sale.
SALE_PRICE_COLUMNS = {"sale_id": TEXT, "product_id": TEXT, "paid_price": PRICE}
SALE_PRICES_SCHEMA = _struct(dict.fromkeys(SALE_PRICE_COLUMNS, TEXT))

# The promotion calendar. Both dates are inclusive. A null array matches all IDs; an empty one matches none.
PROMOTIONS_SCHEMA = _struct(
    {
        "promotion_id": LongType(),
        "promotion_name": TEXT,
        "start_date": DATE,
        "end_date": DATE,
        "store_ids": ArrayType(TEXT),
        "product_ids": ArrayType(TEXT),
    }
)
