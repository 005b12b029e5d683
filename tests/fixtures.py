"""Small hand-made inputs.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_HEADER = (
    "transaction_id,date,customer_id,segment,region,country,product_category,budget_amount,"
    "actual_amount,cost,revenue,claim_flag,claim_amount,churn_flag,orders_count"
).split(",")

# Eight invented feed rows that exercise statistics-before-dedupe, title
# case, missing values, the customer fan-out and the two retention rates.
GOLDEN_ROWS = [
    ["T1", "2023-01-15", "C1", "retail", "Westrn Cape", "south africa", "insurance", "1 000,00", "1 200,00", "400,00", "2 000,00", "1", "500,00", "0", "2"],
    ["T2", "2023-02-20", "C1", " RETAIL ", "Gauteng", "South Africa", "Loans", "2 000,00", "1 500,00", "-600,00", "NA 3 000,00", "0", "0", "1", "1"],
    ["T3", "not-a-date", "", "Corporate", "Gauteng", "SOUTH AFRICA", "cards", "0", "300,00", "", "1 000,00", "0", "0", "0", "3"],
    ["T4", "2024-02-29", "C2", "", "Western Cape", "", "Insurance", "N/A", "2 500,50", "800,00", "4 000,00", "1", "1 000,00", "1", "4"],
    ["T1", "2024-12-30", "C9", "Corporate", "Limpopo", "Namibia", "Savings", "9 000,00", "9 000,00", "5 000,00", "9 000,00", "0", "0", "0", "9"],
    ["T5", "2023-07-01", "C3", "high-net worth", "", "South Africa", "", "-500,00", "700,00", "200,00", "", "0", "", "0", "1"],
    ["T6", "2023-07-01", "C2", "Retail", "Western Cape", "South Africa", "Investments", "4 000,00", "3 000,00", "1 000,00", "-5 000,00", "0", "0", "1", "2"],
    ["T7", "2024-01-10", "", "Retail", "Limpopo", "South Africa", "Savings", "100,00", "150,00", "50,00", "250,00", "0", "-20", "0", "1"],
]


def feed_frame(spark: SparkSession, rows: list[list[str | None]]) -> DataFrame:
    """Raw feed rows as text with ``_row_id`` in the given order."""
    schema = T.StructType(
        [T.StructField("_row_id", T.LongType())] + [T.StructField(c, T.StringType()) for c in FEED_HEADER]
    )
    return spark.createDataFrame([[i, *r] for i, r in enumerate(rows)], schema)


def golden_feed(spark: SparkSession) -> DataFrame:
    return feed_frame(spark, GOLDEN_ROWS)

SALE_SCHEMA = (
    "sale_id long, sale_date date, product_name string, product_category string, segment_name string, country_name string, "
    "discount_pct decimal(5,2), units_sold decimal(18,2), manufacturing_price decimal(18,2), sale_price decimal(18,2), "
    "gross_sales decimal(18,2), discounts decimal(18,2), net_sales decimal(18,2), cogs decimal(18,2), profit decimal(18,2), loaded_at timestamp"
)


def sale_line(sale_id: int, **values) -> dict:
    """An invented sale of ten units at 5.00 that cost 2.00 each, with 10 % discount."""
    line = {
        "sale_id": sale_id, "sale_date": dt.date(2024, 3, 5), "product_name": "Atlas", "product_category": "Cards", "segment_name": "Retail",
        "country_name": "Kenya", "discount_pct": 10, "units_sold": 10, "manufacturing_price": 2, "sale_price": 5, "gross_sales": 50,
        "discounts": 5, "net_sales": 45, "cogs": 20, "profit": 25, "loaded_at": dt.datetime(2024, 3, 6, tzinfo=dt.timezone.utc),
    }
    return line | values


def sale_frame(spark: SparkSession, lines: list[dict]) -> DataFrame:
    rows = [{k: Decimal(v) if isinstance(v, int) and k != "sale_id" else v for k, v in line.items()} for line in lines]
    return spark.createDataFrame(rows, SALE_SCHEMA)


def sale_references(spark: SparkSession) -> list[DataFrame]:
    """Discount bands, countries and segments for the invented sales."""
    return [
        spark.createDataFrame([(1, "All", Decimal(0), Decimal(100))], "band_id int, band_name string, min_discount decimal(5,2), max_discount decimal(5,2)"),
        spark.createDataFrame([("Kenya", "KEN", "East")], "country_name string, country_code string, region string"),
        spark.createDataFrame([("Retail", None)], "segment_name string, segment_description string"),
    ]
