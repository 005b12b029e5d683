"""Stage two: the dashboard star schema built from the cleaned feed.

A fact table keyed by transaction and three dimensions: customers (one row
per attribute combination, not per customer), observed dates and product
categories.  All four come from one cleaned input and need no joins.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.functions.numbers import parse_amount_lenient
from finmart.schemas import AMOUNTS, CATEGORIES, FACT_COLUMNS

# Product categories that the dashboard classes as risk products.
RISK_CATEGORIES = ("Insurance", "Loans")
RISK_TYPE = "Risk Products"
TRANSACTIONAL_TYPE = "Transactional Products"


class Star(NamedTuple):
    fact_transactions: DataFrame
    dim_customers: DataFrame
    dim_date: DataFrame
    dim_products: DataFrame


def as_read_back(cleaned: DataFrame) -> DataFrame:
    """The cleaned rows as a CSV round trip returns them: empty categories are NULL."""
    return cleaned.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in CATEGORIES if c in cleaned.columns})


def coerce_amounts(df: DataFrame) -> DataFrame:
    """Lenient amount rule for text amounts; numeric columns are left alone."""
    types = dict(df.dtypes)
    return df.withColumns({c: parse_amount_lenient(c) for c in AMOUNTS if types.get(c) == "string"})


def fact_transactions(cleaned: DataFrame) -> DataFrame:
    """Twelve fact columns plus profit, variance and variance_pct (a fraction).

    variance_pct is NULL when the budget is 0; a NULL operand gives NULL.
    """
    fact = coerce_amounts(cleaned).select(*FACT_COLUMNS)
    variance = F.col("actual_amount") - F.col("budget_amount")
    return fact.withColumns(
        {
            "profit": F.col("revenue") - F.col("cost"),
            "variance": variance,
            "variance_pct": F.when(F.col("budget_amount") != 0, variance / F.col("budget_amount")),
        }
    )


def dim_customers(cleaned: DataFrame) -> DataFrame:
    """Distinct (customer_id, segment, region, country); NULL equals NULL."""
    return cleaned.select("customer_id", "segment", "region", "country").distinct()


def dim_date(fact: DataFrame) -> DataFrame:
    """One row per date that occurs in the fact, with its calendar parts."""
    dates = fact.select(F.col("date").cast("date").alias("date")).where(F.col("date").isNotNull()).distinct()
    return dates.select(
        "date",
        F.dayofmonth("date").alias("day"),
        F.month("date").alias("month"),
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.date_format("date", "yyyy-MM").alias("month_year"),
    )


def dim_products(fact: DataFrame, risk_categories: tuple[str, ...] = RISK_CATEGORIES) -> DataFrame:
    """One row per product category (NULL is one), classed risk or transactional."""
    cats = fact.select("product_category").distinct()
    return cats.withColumn(
        "product_type",
        F.when(F.col("product_category").isin(*risk_categories), F.lit(RISK_TYPE)).otherwise(F.lit(TRANSACTIONAL_TYPE)),
    )


def star_schema(cleaned: DataFrame) -> Star:
    """Fact and three dimensions from the cleaned (read-back) rows."""
    fact = fact_transactions(cleaned)
    return Star(fact, dim_customers(cleaned), dim_date(fact), dim_products(fact))
