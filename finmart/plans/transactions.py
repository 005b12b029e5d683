"""Transaction feed jobs: stage one (cleaning), the dashboard star and its metrics.

Every function here takes a SparkSession and the folder holding the input
tables (``raw_transactions.parquet`` ...) and returns a DataFrame.  Nothing
is collected; the caller decides when to run it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finmart.functions.dates import parse_date_strict
from finmart.functions.text import na_to_null
from finmart.operators import cleaning, feed_quality, metrics, models, reports, sketches, star
from finmart.operators.warehouse import ts_literal
from finmart.plans import refresh
from finmart.schemas import AMOUNTS, CLEANED_SCHEMA, FEED_COLUMNS
from finmart.sources.csv_feed import read_exact_csv
from finmart.sources.publish import input_fingerprint, write_committed
from finmart.sources.tables import read_table
from finmart.sources.versions import read_version
from finmart.sources.workspace import materialize, job_dir


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_transactions")


def cleaned_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one's cleaned rows, one per transaction_id."""
    return cleaning.clean_transactions(raw_transactions(spark, data_dir))


def cleaned_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows written once under the checkpoint folder, for models that read them many times."""
    return materialize(cleaned_transactions(spark, data_dir), "cleaned")


def transaction_star(spark: SparkSession, data_dir: str) -> star.Star:
    """The dashboard star over the cleaned rows as stage two reads them back."""
    return star.star_schema(star.as_read_back(cleaned_transactions(spark, data_dir)))


def written_star(spark: SparkSession, data_dir: str) -> star.Star:
    """The same star for jobs that read it several times: the feed is cleaned and written once."""
    rows = star.as_read_back(cleaned_transactions(spark, data_dir)).select(*FEED_COLUMNS)
    return star.star_schema(materialize(rows, "star-rows"))


def cleaning_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill values of stage one: amount medians, latest date, category modes."""
    fills = cleaning.fill_values(cleaning.normalize_rows(raw_transactions(spark, data_dir)))
    return fills.drop("_n_bad")


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """First delivered raw row of every transaction_id, untouched."""
    return cleaning.keep_first(raw_transactions(spark, data_dir), ["transaction_id"], "_row_id")


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return transaction_star(spark, data_dir).fact_transactions


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return transaction_star(spark, data_dir).dim_customers


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return transaction_star(spark, data_dir).dim_date


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return transaction_star(spark, data_dir).dim_products


def fact_customer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    s = written_star(spark, data_dir)
    return metrics.fact_customer_join(s.fact_transactions, s.dim_customers)


def regional_variance_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    s = written_star(spark, data_dir)
    return metrics.regional_variance_stddev(s.fact_transactions, s.dim_customers)


def dashboard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve dashboard metrics as one row (in memory, no exports)."""
    s = written_star(spark, data_dir)
    return metrics.dashboard_metrics(s.fact_transactions, s.dim_customers)


def dax_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.dax_measures(written_star(spark, data_dir).fact_transactions)


def dax_measures_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three exported measures for every month, as a month slicer shows them."""
    return metrics.dax_measures(reports.with_month_year(written_star(spark, data_dir).fact_transactions), by=["month_year"])


def customer_retention_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's customers that did not churn in it."""
    return reports.customer_retention_trend(fact_transactions(spark, data_dir))


def monthly_financial_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_financial_trend(fact_transactions(spark, data_dir))


def category_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    s = transaction_star(spark, data_dir)
    return reports.category_profitability(s.fact_transactions, s.dim_products)


def customer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_value_summary(fact_transactions(spark, data_dir))


def top_customers_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers_by_profit(customer_value_summary(spark, data_dir))


def loss_ratio_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.loss_ratio_by_location(cleaned_transactions(spark, data_dir))


def churn_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.churn_cohort_retention(fact_transactions(spark, data_dir))


def budget_variance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.budget_variance_outliers(fact_transactions(spark, data_dir))


def customer_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_attribute_conflicts(dim_customers(spark, data_dir))


def regional_risk_exposure_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    s = written_star(spark, data_dir)
    return reports.regional_risk_exposure_by_year(s.fact_transactions, s.dim_customers)


def loss_ratio_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.loss_ratio_by_month(fact_transactions(spark, data_dir))


def claims_development_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The insurance loss ratio of every month as late transactions arrive."""
    return reports.claims_development(cleaned_transactions(spark, data_dir))


def claims_reserve_estimate(spark: SparkSession, data_dir: str, valued_at: str = "2024-07-01 00:00:00") -> DataFrame:
    """Insurance claims still to come at ``valued_at`` (UTC); transactions whose date was filled don't count."""
    dated = raw_transactions(spark, data_dir).withColumn("dated", parse_date_strict("date").isNotNull())
    return reports.claims_reserves(cleaning.clean_transactions(dated).where("dated"), ts_literal(valued_at))


def transaction_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each month would show if corrections replaced the first delivery of a transaction."""
    return reports.correction_impact(cleaning.clean_rows(raw_transactions(spark, data_dir)))


def retention_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.retention_rate_by_segment(star.as_read_back(cleaned_transactions(spark, data_dir)))


def budget_variance_pct_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.budget_variance_pct_by_region(cleaned_transactions(spark, data_dir))


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quality.feed_quality_report(raw_transactions(spark, data_dir))


def transaction_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defects of every feed row, kept as a quarantine table."""
    raw = raw_transactions(spark, data_dir)
    defects = feed_quality.transaction_defects(raw)
    folder = write_committed(spark, job_dir(spark, "quarantine"), "defects", input_fingerprint(raw), lambda p: defects.write.parquet(p))
    return spark.read.parquet(folder)


def duplicate_transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quality.duplicate_transaction_report(raw_transactions(spark, data_dir))


def clean_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one as a job: publish cleaned and display CSV, return the cleaned rows written."""
    outputs = refresh.stage_one(spark, raw_transactions(spark, data_dir), job_dir(spark, "stage-one"))
    return refresh.read_cleaned_text(spark, outputs["cleaned"])


def display_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The display copy as written by stage one."""
    outputs = refresh.stage_one(spark, raw_transactions(spark, data_dir), job_dir(spark, "stage-one"))
    text_amounts = T.StructType(
        [T.StructField(f.name, T.StringType() if f.name in AMOUNTS else f.dataType) for f in CLEANED_SCHEMA.fields]
    )
    return read_exact_csv(spark, outputs["display"], text_amounts)


def dashboard_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage two as a job over stage one's CSV: publish star CSVs and metrics JSON."""
    root = job_dir(spark, "refresh")
    outputs = refresh.end_to_end(spark, raw_transactions(spark, data_dir), root)
    return refresh.read_metrics(spark, outputs["metrics"])


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both stages end to end; one row per published output with its row count."""
    root = job_dir(spark, "refresh")
    outputs = refresh.end_to_end(spark, raw_transactions(spark, data_dir), root)
    return refresh.output_counts(spark, outputs)


def incremental_feed_refresh(spark: SparkSession, data_dir: str, cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Publish the feed as delivered before ``cutoff``, then refresh it with all rows; returns what was added or changed."""
    raw, root = raw_transactions(spark, data_dir), job_dir(spark, "published-feed")
    refresh.publish_feed(spark, raw.where(F.col("received_at") < ts_literal(cutoff)), root)
    return read_version(spark, root, refresh.publish_feed(spark, raw, root), refresh.FEED_CHANGES)


def cleaned_feed_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows published by year and month; one row per written partition."""
    raw = raw_transactions(spark, data_dir)
    folder = refresh.publish_partitioned(
        spark, cleaning.clean_transactions(raw), job_dir(spark, "cleaned-by-month"), input_fingerprint(raw)
    )
    return refresh.partition_summary(spark, folder)


def approx_amount_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate signed amount medians over every raw row (rank error 0.1%)."""
    parsed = cleaning.normalize_rows(raw_transactions(spark, data_dir))
    return sketches.approx_medians(parsed, AMOUNTS)


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: rows and approximate distinct customers (HyperLogLog++, 1% rsd)."""
    fact = reports.with_month_year(fact_transactions(spark, data_dir))
    return sketches.approx_distinct_by(fact, ["month_year"], "customer_id", "approx_customers")


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers holding at least 0.5% of the raw feed's rows (hot keys)."""
    raw = raw_transactions(spark, data_dir).select(na_to_null("customer_id").alias("customer_id"))
    return sketches.heavy_hitters(raw, "customer_id")


def churn_propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn scores of holdout transactions from a model trained on the others."""
    return models.churn_propensity_scores(cleaned_once(spark, data_dir))


def claim_probability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim scores of holdout transactions from a model trained on the others."""
    return models.claim_probability_scores(cleaned_once(spark, data_dir))


def customer_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers grouped into value segments by k-means."""
    return models.customer_value_clusters(customer_value_summary(spark, data_dir))


def variance_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction, how unusual its four amounts are together within its category."""
    return models.variance_anomaly_scores(fact_transactions(spark, data_dir))
