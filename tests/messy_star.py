"""Generate raw tables with many edge cases. All values are synthetic and intentionally corrupted."""

import random
from datetime import date, timedelta
from pathlib import Path

from tests.helpers import write_parquet
from tillhouse.schema import (
    FILE_DELIVERIES_SCHEMA,
    LANDED_LINES_SCHEMA,
    PROMOTIONS_SCHEMA,
    SALE_PRICES_SCHEMA,
    SALES_UPDATES_SCHEMA,
    STAR_TABLES,
)

_EDGE_CASE_DATES = [
    None,
    "",
    "tbc",
    "2023-02-30",
    "5-1-2023",
    " 2023-01-05",
    "0000-01-01",
    "1999-12-31",
]
_QUANTITIES = [
    *"11122345",
    "0",
    "-1",
    "-2 pcs",
    "3.0",
    "2.75",
    "1,200",
    "1-2",
    "n/a",
    None,
    "9" * 13,
]
_PRICES = [
    "500",
    "750.0",
    "1500",
    "$1,122.99",
    "732.955",
    "USD 19.5",
    "0",
    "-60.0",
    "on request",
    None,
]
_COUNTRIES = [
    "Japan",
    "CHINA ",
    "Taiwan",
    "France",
    "Italy",
    "UAE",
    "Perú",
    "",
    "Japan\t",
    None,
]
_NAMES = [
    "Ålpha",
    "beta",
    'Kit, "Boxed"',
    "two\nlines",
    "back\\slash",
    "限定",
    "  ",
    None,
]

_HEADERS = {
    "sales_plain.csv": "sale_id,sale_date,store_id,product_id,quantity",
    "sales_shuffled.csv": "Store_ID,SALE_ID,till.no,product_id,quantity,sale_date,Sold By",
    "sales_short.csv": "sale_id,store_id",
    "sales_twice.csv": "sale_id,sale_date,store_id,product_id,quantity,Quantity,x,X",
    "products_a.csv": "Product_ID,Product_Name,Category_ID,Launch_Date,Price",
    "products_B.csv": "price,product_id,product_name,category_id,launch_date,",
    "notes.txt": "sale_id,sale_date,store_id,product_id,quantity",
}
_FIELDS = [
    "a",
    " B ",
    "7",
    "12.5",
    "2023-01-05",
    "",
    '""',
    '"x,y"',
    '"say ""hi"""',
    'in"side',
    "c:\\",
    "é",
]
_MALFORMED_FIELDS = ['"open', '"shut"x', '"', '"""']


class _DirtyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def spelled(self, prefix: str, cardinality: int) -> str | None:
        clean_id = f"{prefix}-{int(cardinality * self.random.random() ** 1.5)}"
        variants = [
            clean_id,
            clean_id.upper(),
            f" {clean_id} ",
            f"{clean_id}\t",
            " ",
            None,
        ]
        return self.random.choices(variants, [80, 8, 8, 1, 1, 2])[0]

    def dated(self, start_date: date, n_days: int) -> str | None:
        if self.random.random() < 0.08:
            return self.random.choice(_EDGE_CASE_DATES)
        sampled_date = start_date + timedelta(self.random.randrange(n_days))
        return sampled_date.strftime(
            self.random.choice(["%Y-%m-%d", "%Y-%m-%d", "%d-%m-%Y"])
        )

    def sale_line(self) -> tuple:
        return (
            self.spelled("sale", 900),
            self.dated(date(2022, 10, 1), 500),
            self.spelled("shop", 22),
            self.spelled("item", 36),
            self.random.choice(_QUANTITIES),
        )

    def promotion(self, promotion_id: int) -> tuple:
        start_date = date(2022, 10, 1) + timedelta(self.random.randrange(500))
        end_date = self.random.choice(
            [None, *(start_date + timedelta(days) for days in (-1, 0, 9, 90))]
        )
        store_ids, product_ids = (
            self.random.choice(
                [None, None, [], *[[self.spelled(prefix, 30) for _ in range(9)]] * 3]
            )
            for prefix in ("shop", "item")
        )
        return promotion_id, None, start_date, end_date, store_ids, product_ids

    def csv_line(self, n_fields: int) -> str:
        n_fields += self.random.choice([0] * 12 + [-1, 1, -n_fields])
        fields = _FIELDS * 8 + _MALFORMED_FIELDS
        return ",".join(self.random.choice(fields) for _ in range(n_fields))


def write_exports(output_dir: Path, seed: int) -> str:
    """Write the five raw tables, sales updates, landed CSV lines, file deliveries, sale prices and promotions."""
    generator = _DirtyDataGenerator(seed)
    choice = generator.random.choice
    tables = {
        "category": [
            (generator.spelled("group", 5), choice(_NAMES)) for _ in range(14)
        ],
        "products": [
            (
                generator.spelled("item", 34),
                choice(_NAMES),
                generator.spelled("group", 6),
                generator.dated(date(2019, 1, 1), 2600),
                choice(_PRICES),
            )
            for _ in range(110)
        ],
        "stores": [
            (
                generator.spelled("shop", 24),
                choice(_NAMES),
                choice(["Oslo", "Lyon", None]),
                choice(_COUNTRIES),
            )
            for _ in range(80)
        ],
        "sales": [generator.sale_line() for _ in range(3000)],
        "warranty": [
            (
                generator.spelled("claim", 700),
                generator.dated(date(2022, 12, 1), 900),
                generator.spelled("sale", 950),
                choice(_NAMES),
            )
            for _ in range(800)
        ],
    }
    for name, rows in tables.items():
        null_row = (None,) * len(STAR_TABLES[name].columns)
        write_parquet(
            output_dir / f"raw_{name}.parquet",
            STAR_TABLES[name].bronze_schema,
            [*rows, *rows[:9], null_row],
        )

    updated_sales = tables["sales"][:60] + [generator.sale_line() for _ in range(500)]
    updates = [(*line, choice([-4, 2, 3, 70])) for line in updated_sales] + [
        (None,) * 5 + (5,)
    ]
    write_parquet(
        output_dir / "raw_sales_updates.parquet", SALES_UPDATES_SCHEMA, updates
    )

    lines = [("sales_empty.csv", 1, _HEADERS["sales_plain.csv"] + ",note")]
    for name, header in _HEADERS.items():
        file_lines = [header] + [
            generator.csv_line(header.count(",") + 1) for _ in range(150)
        ]
        lines += [
            (name, line_no, text) for line_no, text in enumerate(file_lines, start=3)
        ]
    price_list_files = [f"products_list_{index}.csv" for index in range(9)]
    for name in price_list_files:
        price_lines = [
            f'{generator.spelled("item", 40) or ""},x,group-{choice("0129")},,"{choice(_PRICES)}"'
            for _ in range(25)
        ]
        lines += [
            (name, line_no, text)
            for line_no, text in enumerate([_HEADERS["products_a.csv"], *price_lines])
        ]
    generator.random.shuffle(lines)
    write_parquet(output_dir / "raw_csv_lines.parquet", LANDED_LINES_SCHEMA, lines)

    delivery_dates = [None, *(date(2023, month, 1) for month in (1, 4, 7, 10))]
    deliveries = [
        (choice([*price_list_files, "lost.csv"]), choice(delivery_dates))
        for _ in range(16)
    ]
    write_parquet(
        output_dir / "raw_file_deliveries.parquet", FILE_DELIVERIES_SCHEMA, deliveries
    )
    sale_prices = [
        (line[0], line[3], choice(_PRICES))
        for line in generator.random.choices(tables["sales"], k=5000)
    ]
    write_parquet(
        output_dir / "raw_sale_prices.parquet", SALE_PRICES_SCHEMA, sale_prices
    )
    write_parquet(
        output_dir / "raw_promotions.parquet",
        PROMOTIONS_SCHEMA,
        [generator.promotion(n) for n in range(60)],
    )
    return str(output_dir)
