"""Streaming jobs run over a data folder, each returning its final result.

The tables are read as file streams from the folder (each table file is one
micro-batch here; a landing folder receiving files over time works the
same).  Every run gets fresh sink and checkpoint folders under the session's
checkpoint folder; the query processes what is available and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finmart.operators import warehouse
from finmart.plans.sales import DEFAULT_LOAD_TS
from finmart.sources.tables import read_table
from finmart.sources.workspace import new_work_dir
from finmart.streaming import feed
from finmart.streaming import sales as sale_streams
from finmart.streaming.sinks import latest_totals


def _table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = read_table(spark, data_dir, name).schema
    # as a pattern, the path may be one file or a folder of part files
    return feed.file_stream(spark, f"{data_dir.rstrip('/')}/{name}.{{parquet}}", schema)


def stream_transaction_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows accepted by the streaming ingest (first row per transaction_id)."""
    work = new_work_dir(spark, "stream-ingest")
    raw = _table_stream(spark, data_dir, "raw_transactions")
    feed.ingest(raw, f"{work}/sink", f"{work}/checkpoint").awaitTermination()
    rows = feed.accepted_rows(spark, f"{work}/sink")
    return feed.normalize_stream(read_table(spark, data_dir, "raw_transactions")).limit(0) if rows is None else rows


def stream_claims_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running claim totals per category over the deduplicated stream."""
    work = new_work_dir(spark, "stream-claims")
    raw = _table_stream(spark, data_dir, "raw_transactions")
    feed.claims_totals(raw, f"{work}/totals", f"{work}/checkpoint").awaitTermination()
    path = latest_totals(spark, f"{work}/totals")
    return spark.read.parquet(path) if path else feed.sum_claims(feed.normalize_stream(read_table(spark, data_dir, "raw_transactions"))).limit(0)


def stream_feed_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and defects per delivered feed file, kept by a streaming aggregation."""
    work = new_work_dir(spark, "stream-quality")
    feed.feed_quality_counts(_table_stream(spark, data_dir, "raw_transactions"), f"{work}/counts", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(latest_totals(spark, f"{work}/counts"))


def stream_monthly_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net sales and profit of dated, on-time sale lines; the others go to the quarantine beside them."""
    work = new_work_dir(spark, "stream-monthly")
    lines = _table_stream(spark, data_dir, "sale_records")
    sale_streams.late_sales_quarantine(lines, f"{work}/quarantine", f"{work}/quarantine-checkpoint").awaitTermination()
    sale_streams.monthly_net_sales(_table_stream(spark, data_dir, "sale_records"), f"{work}/monthly", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(latest_totals(spark, f"{work}/monthly"))


def stream_late_sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines refused by the monthly stream (late or undated)."""
    work = new_work_dir(spark, "stream-quarantine")
    sale_streams.late_sales_quarantine(_table_stream(spark, data_dir, "sale_records"), f"{work}/quarantine", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/quarantine")


def stream_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension after streaming all category changes into it."""
    work = new_work_dir(spark, "stream-upsert")
    initial = warehouse.wh_dim_product(read_table(spark, data_dir, "sale_records"), DEFAULT_LOAD_TS)
    out = f"{work}/dimension"
    sale_streams.product_upsert(_table_stream(spark, data_dir, "product_changes"), initial, out, f"{work}/checkpoint").awaitTermination()
    return sale_streams.read_dimension(spark, out, initial)
