"""Column lists, schemas and declared column rules of the project's tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The five money columns of the transaction feed.
AMOUNTS = ("budget_amount", "actual_amount", "cost", "revenue", "claim_amount")
# Amounts that cleaning makes absolute; claim_amount keeps its sign.
ABSOLUTE_AMOUNTS = ("budget_amount", "actual_amount", "cost", "revenue")
CATEGORIES = ("segment", "product_category", "country")
FLAGS = ("claim_flag", "churn_flag")
# Business columns of the raw feed, in feed order.
FEED_COLUMNS = (
    "transaction_id",
    "date",
    "customer_id",
    "segment",
    "region",
    "country",
    "product_category",
    "budget_amount",
    "actual_amount",
    "cost",
    "revenue",
    "claim_flag",
    "claim_amount",
    "churn_flag",
    "orders_count",
)

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CLEANED_SCHEMA = T.StructType(
    [
        T.StructField("_row_id", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("budget_amount", T.DoubleType()),
        T.StructField("actual_amount", T.DoubleType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("claim_flag", T.IntegerType()),
        T.StructField("claim_amount", T.DoubleType()),
        T.StructField("churn_flag", T.IntegerType()),
        T.StructField("orders_count", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("memo", T.StringType()),
    ]
)
CLEANED_COLUMNS = tuple(f.name for f in CLEANED_SCHEMA.fields)

FACT_COLUMNS = (
    "transaction_id",
    "date",
    "customer_id",
    "product_category",
    "budget_amount",
    "actual_amount",
    "cost",
    "revenue",
    "claim_flag",
    "claim_amount",
    "churn_flag",
    "orders_count",
)

#: Columns of delivered sale files; a file may lack some and order them as it likes.
SALE_FILE_COLUMNS = (
    "sale_id bigint, sale_date date, product_name string, product_category string, segment_name string, country_name string, "
    "discount_pct decimal(5,2), units_sold decimal(18,2), manufacturing_price decimal(18,2), sale_price decimal(18,2), "
    "gross_sales decimal(18,2), discounts decimal(18,2), net_sales decimal(18,2), cogs decimal(18,2), profit decimal(18,2), "
    "loaded_at timestamp"
)

# Sales warehouse: table -> (key column, declared column rules).
# Rules: "not_null" columns, ("max_length", n) text limits and
# ("decimal", precision, scale) ranges, as the warehouse DDL declares them.
WAREHOUSE_KEYS = {
    "DimDate": "DateKey",
    "DimProduct": "ProductKey",
    "DimSegment": "SegmentKey",
    "DimCountry": "CountryKey",
    "DimDiscountBand": "DiscountBandKey",
    "FactSales": "SalesKey",
}
FACT_FOREIGN_KEYS = {
    "DateKey": "DimDate",
    "ProductKey": "DimProduct",
    "SegmentKey": "DimSegment",
    "CountryKey": "DimCountry",
    "DiscountBandKey": "DimDiscountBand",
}
FACT_MEASURES = (
    "UnitsSold",
    "ManufacturingPrice",
    "SalePrice",
    "GrossSales",
    "Discounts",
    "NetSales",
    "COGS",
    "Profit",
)
# sale_records column -> FactSales measure
MEASURE_SOURCES = {
    "units_sold": "UnitsSold",
    "manufacturing_price": "ManufacturingPrice",
    "sale_price": "SalePrice",
    "gross_sales": "GrossSales",
    "discounts": "Discounts",
    "net_sales": "NetSales",
    "cogs": "COGS",
    "profit": "Profit",
}
NOT_NULL = {
    "DimDate": (
        "DateKey",
        "Date",
        "Day",
        "MonthNumber",
        "MonthName",
        "Quarter",
        "Year",
        "DayOfWeek",
        "DayOfWeekName",
        "IsWeekend",
    ),
    "DimProduct": ("ProductName",),
    "DimSegment": ("SegmentName",),
    "DimCountry": ("CountryName",),
    "DimDiscountBand": ("BandName",),
    "FactSales": tuple(FACT_FOREIGN_KEYS) + FACT_MEASURES,
}
MAX_LENGTH = {
    "DimDate": {"MonthName": 20, "DayOfWeekName": 10},
    "DimProduct": {"ProductName": 50, "ProductCategory": 50},
    "DimSegment": {"SegmentName": 50, "SegmentDescription": 100},
    "DimCountry": {"CountryName": 50, "CountryCode": 3, "Region": 50},
    "DimDiscountBand": {"BandName": 20},
}
DECIMAL_RANGE = {
    "DimDiscountBand": {"MinDiscount": (5, 2), "MaxDiscount": (5, 2)},
    "FactSales": {m: (18, 2) for m in FACT_MEASURES},
}
WAREHOUSE_TABLES = tuple(WAREHOUSE_KEYS)
