"""Feed checks, export jobs, sketches and models."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from finmart.operators import cleaning, sketches
from finmart.plans import refresh
from finmart.plans import transactions as tx
from finmart.sources.tables import read_table
from finmart.schemas import AMOUNTS
from tests.fixtures import GOLDEN_ROWS, feed_frame


def test_end_to_end_outputs_and_rerun(spark, tmp_dir):
    raw = feed_frame(spark, GOLDEN_ROWS).withColumns(
        {"source_file": F.lit("inbound/x.csv"), "received_at": F.timestamp_seconds(F.lit(1_700_000_000)), "memo": F.lit('say "hi"\nbye')}
    )
    first = refresh.end_to_end(spark, raw, tmp_dir)
    counts = {r.output_name: r.n_rows for r in refresh.output_counts(spark, first).collect()}
    assert counts == {
        "cleaned": 7, "display": 7, "fact_transactions": 7, "dim_customers": 6, "dim_date": 6, "dim_products": 5, "metrics": 1,
    }
    again = refresh.end_to_end(spark, raw, tmp_dir)
    assert again == first
    doc = json.loads(spark.read.text(first["metrics"]).first().value)
    assert doc["Loss Ratio"] == pytest.approx(0.1875) and doc["Total Customers"] == 4
    assert set(doc["_dax_formulas"]) == {"Loss Ratio", "Customer Retention Rate", "Budget Variance %"}
    cleaned = refresh.read_cleaned_text(spark, first["cleaned"])
    assert cleaned.where(F.col("memo") == 'say "hi"\nbye').count() == 7
    display = {r.transaction_id: r.actual_amount for r in spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(first["display"]).collect()}
    assert display["T4"] == "2 500,50" and display["T1"] == "1 200,00"


def test_approx_medians_within_rank_error(spark, sf_small):
    parsed = cleaning.normalize_rows(tx.raw_transactions(spark, sf_small))
    approx = sketches.approx_medians(parsed, AMOUNTS).first()
    for c in AMOUNTS:
        values = sorted(r[0] for r in parsed.select(c).where(F.col(c).isNotNull()).collect())
        n, v = len(values), approx[f"median_{c}"]
        positions = [i + 1 for i, x in enumerate(values) if x == v]
        assert positions and min(abs(r - n / 2) for r in positions) <= 0.005 * n + 1


def test_heavy_hitters_are_exact(spark, sf_small):
    raw = tx.raw_transactions(spark, sf_small)
    got = {r.customer_id: r.est_rows for r in sketches.heavy_hitters(raw.select("customer_id"), "customer_id").collect()}
    n = raw.count()
    exact = {r.customer_id: r["count"] for r in raw.where(F.col("customer_id").isNotNull()).groupBy("customer_id").count().collect()}
    assert got == {k: v for k, v in exact.items() if v >= 0.005 * n}


def test_partitioned_publish(spark, sf_small, tmp_dir):
    cleaned = tx.cleaned_transactions(spark, sf_small)
    folder = refresh.publish_partitioned(spark, cleaned, tmp_dir, "k1")
    summary = refresh.partition_summary(spark, folder)
    assert summary.agg(F.sum("n_rows")).first()[0] == cleaned.count()
    assert refresh.publish_partitioned(spark, cleaned, tmp_dir, "k1") == folder
    assert os.path.isdir(folder.replace("file:", ""))


def test_approx_distinct_within_five_percent(spark, sf_small):
    fact = tx.fact_transactions(spark, sf_small).withColumn("month_year", F.date_format("date", "yyyy-MM"))
    approx = {r.month_year: r.approx_customers for r in sketches.approx_distinct_by(fact, ["month_year"], "customer_id", "approx_customers").collect()}
    exact = {r.month_year: r.n for r in fact.groupBy("month_year").agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_quantiles_within_rank_error(spark, sf_small):
    sales = read_table(spark, sf_small, "sale_records")
    got = sketches.approx_quantiles_by(sales, "product_name", "net_sales", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]).collect()
    values = {}
    for r in sales.where(F.col("product_name").isNotNull() & F.col("net_sales").isNotNull()).select("product_name", "net_sales").collect():
        values.setdefault(r.product_name, []).append(r.net_sales)
    for row in got:
        vals = sorted(values[row.product_name])
        n = len(vals)
        assert row.n_values == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(r - q * n) for r in positions) <= 0.01 * n + 1
