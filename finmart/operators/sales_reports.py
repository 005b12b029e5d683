"""Reports on the sale lines themselves: late loads, name variants, coverage, conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.dates import month_key, whole_days
from finmart.functions.text import fold_name

NAME_COLUMNS = ("product_name", "segment_name", "country_name")


def late_sales_report(sales: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per sale month: rows, late rows (loaded > N days after), their net sales, max delay."""
    dated = sales.where(F.col("sale_date").isNotNull()).withColumn(
        "_delay", whole_days(F.col("sale_date"), F.col("loaded_at"))
    )
    late = F.col("_delay") > late_after_days
    return dated.groupBy(month_key(F.col("sale_date")).alias("sale_month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.coalesce(F.sum(F.when(late, F.col("net_sales"))), F.lit(0)).cast("decimal(28,2)").alias("late_net_sales"),
        F.max("_delay").cast("int").alias("max_delay_days"),
    )


def name_counts(sales: DataFrame, columns: tuple[str, ...] = NAME_COLUMNS) -> DataFrame:
    """(column_name, spelling, n_rows) for the present names of ``columns``."""
    return (
        sales.select(*columns)
        .unpivot([], list(columns), "column_name", "spelling")
        .where(F.col("spelling").isNotNull())
        .groupBy("column_name", "spelling")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def name_variant_report(sales: DataFrame, columns: tuple[str, ...] = NAME_COLUMNS) -> DataFrame:
    """Spellings whose folded form (case, accents, spacing) another spelling shares.

    Folding runs on the distinct spellings only, after the row counts are
    aggregated, so the Python step sees a handful of values per column.
    """
    counted = name_counts(sales, columns).withColumn("folded_name", fold_name("spelling"))
    w = Window.partitionBy("column_name", "folded_name")
    return (
        counted.withColumn("_n", F.count(F.lit(1)).over(w))
        .where(F.col("_n") > 1)
        .select("column_name", "folded_name", "spelling", "n_rows")
    )


def reference_coverage_report(sales: DataFrame, segment_ref: DataFrame, country_ref: DataFrame) -> DataFrame:
    """Segment and country names of the sales that no reference row names exactly."""
    counted = name_counts(sales, ("segment_name", "country_name"))
    known = segment_ref.select(F.lit("segment_name").alias("column_name"), F.col("segment_name").alias("spelling")).unionByName(
        country_ref.select(F.lit("country_name").alias("column_name"), F.col("country_name").alias("spelling"))
    )
    return counted.join(known, ["column_name", "spelling"], "left_anti").select(
        "column_name", F.col("spelling").alias("name"), "n_rows"
    )


def product_category_conflicts(sales: DataFrame) -> DataFrame:
    """Products whose sale lines disagree on the category, with the one the dimension keeps."""
    pairs = sales.where(F.col("product_name").isNotNull() & F.col("product_category").isNotNull()).select(
        "product_name", "product_category"
    ).distinct()
    return (
        pairs.groupBy("product_name")
        .agg(F.array_sort(F.collect_list("product_category")).alias("categories"))
        .select(
            "product_name",
            F.size("categories").cast("long").alias("n_categories"),
            "categories",
            F.array_max("categories").alias("chosen_category"),
        )
        .where(F.col("n_categories") >= 2)
    )
