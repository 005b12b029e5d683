"""Reports over a few invented transactions and sales, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import statistics

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from finmart.operators import kpis, metrics, reports, sales_reports, warehouse
from finmart.plans import transactions, warehouse_load
from tests.fixtures import sale_frame, sale_line, sale_references

FACT = [
    # id, date, customer, category, budget, actual, cost, revenue, claim flag, claim, churn, orders, segment, region
    ("T1", "2024-01-05", "A", "Insurance", 100.0, 120.0, 40.0, 200.0, 1, 50.0, 0, 2, "Retail", "North"),
    ("T2", "2024-01-20", "B", "Loans", 200.0, 180.0, 50.0, 100.0, 0, 0.0, 1, 1, "Retail", None),
    ("T3", "2024-02-02", "A", "Insurance", 0.0, 30.0, 10.0, 0.0, 1, 70.0, 1, 3, "Retail", "North"),
    ("T4", "2024-02-03", "C", "Loans", 100.0, 100.0, 30.0, 300.0, 0, 0.0, 0, None, "Corporate", "South"),
]
FACT_SCHEMA = (
    "transaction_id string, date string, customer_id string, product_category string, budget_amount double, actual_amount double, "
    "cost double, revenue double, claim_flag int, claim_amount double, churn_flag int, orders_count int, segment string, region string"
)


def rows(df, *columns) -> dict:
    """The other columns of each row by its first one (or first few)."""
    listed = [tuple(r) for r in (df.select(*columns) if columns else df).collect()]
    return {r[0]: pytest.approx(r[1:]) if all(isinstance(x, (int, float)) for x in r[1:]) else r[1:] for r in listed}


@pytest.fixture(scope="module")
def fact(spark):
    frame = spark.createDataFrame(FACT, FACT_SCHEMA).withColumn("date", F.to_date("date"))
    return frame.selectExpr("*", "revenue - cost AS profit", "actual_amount - budget_amount AS variance", "concat(region, ', Kenya') AS location")


def test_monthly_trend_and_categories(spark, fact):
    trend = reports.monthly_financial_trend(fact)
    assert rows(trend) == {"2024-01": (2, 300, 90, 210, 300, 300, 0, 50, 1, 0), "2024-02": (2, 300, 40, 260, 100, 130, 30, 70, 1, 0.3)}
    types = spark.createDataFrame([("Insurance", "Risk"), ("Loans", "Risk")], "product_category string, product_type string")
    found = reports.category_profitability(fact, types).drop("product_type")
    assert rows(found) == {"Insurance": (2, 200, 50, 150, 120, 0.75, 0.6), "Loans": (2, 400, 80, 320, 0, 0.8, 0)}


def test_customers(spark, fact):
    summary = reports.customer_value_summary(fact)
    assert rows(summary.drop("first_date", "last_date")) == {"A": (2, 200, 150, 120, 5, 1), "B": (1, 100, 50, 0, 1, 1), "C": (1, 300, 270, 0, 0, 0)}
    assert rows(summary, "customer_id", "first_date", "last_date")["A"] == (dt.date(2024, 1, 5), dt.date(2024, 2, 2))
    tied = summary.withColumn("total_profit", F.greatest("total_profit", F.lit(150.0)))
    assert rows(reports.top_customers_by_profit(tied, k=2), "customer_id", "profit_rank") == {"C": (1,), "A": (2,), "B": (2,)}
    dims = spark.createDataFrame([("A", "s", "r", "c"), ("A", "s", "q", "c"), ("B", "s", "r", "c")], "customer_id string, segment string, region string, country string")
    assert rows(reports.customer_attribute_conflicts(dims)) == {"A": (2, 1, 2, 1)}


def test_loss_ratios(fact):
    assert rows(reports.loss_ratio_by_location(fact)) == {"North, Kenya": (120, 200, 0.6, 2), None: (0, 0, 0, 0), "South, Kenya": (0, 0, 0, 0)}
    assert rows(reports.loss_ratio_by_month(fact)) == {"2024-01": (50, 200, 0.25), "2024-02": (70, 0, 0)}


def test_retention_and_budgets(fact):
    assert rows(reports.churn_cohort_retention(fact)) == {"2024-01": (2, 2, 0), "2024-02": (1, 0, 1)}
    assert rows(reports.retention_rate_by_segment(fact)) == {"Retail": (2, 2, 0), "Corporate": (1, 0, 1)}
    assert rows(reports.budget_variance_pct_by_region(fact)) == {"North": (100, 150, 0.5), None: (200, 180, -0.1), "South": (100, 100, 0)}
    measures = rows(metrics.dax_measures(reports.with_month_year(fact), by=["month_year"]))
    assert measures == {"2024-01": (0.25, 0.5, 0), "2024-02": (0, 0.5, 0.3)}


def test_variance_outliers(spark):
    variances = [0.0] * 20 + [100.0]
    data = [(f"T{k}", "Cards", v) for k, v in enumerate(variances)] + [("X", "Loans", 1e9), ("Y", "Cards", None)]
    found = reports.budget_variance_outliers(spark.createDataFrame(data, "transaction_id string, product_category string, variance double"))
    z = (100 - statistics.mean(variances)) / statistics.stdev(variances)
    assert rows(found, "transaction_id", "z_score") == {"T20": (pytest.approx(z),)}


@pytest.fixture(scope="module")
def lines(spark):
    return sale_frame(
        spark,
        [
            sale_line(1),
            sale_line(2, sale_date=dt.date(2024, 4, 7), net_sales=90, profit=50, segment_name="Corporate"),
            sale_line(3, sale_date=dt.date(2024, 6, 7), loaded_at=dt.datetime(2024, 8, 6, tzinfo=dt.timezone.utc)),
            sale_line(4, product_name="Borea", country_name="Uganda", net_sales=15, profit=5, product_category="Loans"),
            sale_line(5, country_name=None),
            sale_line(6, product_name="ATLAS ", sale_date=dt.date(2023, 3, 7), product_category="Loans"),
            sale_line(7, product_category="Loans", sale_date=None),
        ],
    )


@pytest.fixture(scope="module")
def wh(spark, lines):
    dims = warehouse_load.written_dimensions(warehouse.build_dimensions(lines, *sale_references(spark), "2025-01-01"), "by-hand")
    return dims._replace(fact_sales=warehouse.wh_fact_sales(lines, dims, "2025-01-01"))


def test_kpi_reports(lines, wh):
    found = kpis.kpi_reconciliation(lines, wh, kpis.financial_kpis(wh)).first()
    assert tuple(found) == (7, 5, 330, 240, 180, 130)
    assert rows(kpis.kpi_by_discount_band(wh)) == {"All": (5, 250, 25, 240, 0.1)}
    pivot = rows(kpis.segment_month_net_sales_pivot(wh, {"Corporate": "corporate"}))
    assert pivot == {"2024-03": (0, 60), "2024-04": (90, 0), "2024-06": (0, 45), "2023-03": (0, 45)}
    year = {(r.Year, r.CountryName): (r.total_sales, round(r.share, 4)) for r in kpis.country_sales_share(wh).collect()}
    assert year == {(2024, "Kenya"): (180, 0.9231), (2024, "Uganda"): (15, 0.0769), (2023, "Kenya"): (45, 1)}


def test_kpi_trends(wh):
    growth = {(r.ProductName, r.month): (r.net_sales, r.prev_net_sales, r.growth) for r in kpis.product_sales_mom_growth(wh).collect()}
    assert growth[("Atlas", "2024-04")] == (90, 45, 1) and growth[("Atlas", "2024-06")] == (45, None, None)
    profit = {(r.CountryName, r.Year, r.MonthNumber): (r.profit, r.ytd_profit) for r in kpis.ytd_profit_by_country(wh).collect()}
    assert profit[("Kenya", 2024, 6)] == (25, 100) and profit[("Kenya", 2023, 3)] == (25, 25)
    best = {(r.CountryName, r.ProductName): r.sales_rank for r in kpis.top_products_by_country(wh, k=1).collect()}
    assert best == {("Kenya", "Atlas"): 1, ("Uganda", "Borea"): 1}


def test_sale_line_reports(spark, lines):
    assert rows(sales_reports.late_sales_report(lines))["2024-06"] == (1, 1, 45, 60)
    variants = {(r.column_name, r.spelling): r.n_rows for r in sales_reports.name_variant_report(lines).collect()}
    assert variants == {("product_name", "Atlas"): 5, ("product_name", "ATLAS "): 1}
    _, countries, segments = sale_references(spark)
    missing = {tuple(r) for r in sales_reports.reference_coverage_report(lines, segments, countries).collect()}
    assert missing == {("country_name", "Uganda", 1), ("segment_name", "Corporate", 1)}
    assert [tuple(r) for r in sales_reports.product_category_conflicts(lines).collect()] == [("Atlas", 2, ["Cards", "Loans"], "Loans")]


def test_category_history(spark):
    at = [dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3, 4)]
    changes = [(1, "Atlas", "Cards", at[0]), (2, "Atlas", "Cards", at[1]), (3, "Atlas", None, at[2]), (4, "Atlas", "Loans", at[2]), (4, "Atlas", "Loans", at[2]), (5, "Atlas", None, at[3])]
    frame = spark.createDataFrame(changes, "change_id long, product_name string, product_category string, changed_at timestamp")
    found = warehouse.product_category_history(frame).selectExpr("product_category", "day(valid_from)", "day(valid_to)", "is_current").collect()
    assert {tuple(r) for r in found} == {("Cards", 1, 3, False), ("Loans", 3, 4, False), (None, 4, None, True)}


def test_layout_serves_both_lookups(spark, tmp_dir):
    fact = spark.range(40_000).selectExpr(
        "id AS SalesKey", "CAST(date_format(date_add(DATE'2023-01-01', CAST(id * 7 % 730 AS INT)), 'yyyyMMdd') AS INT) AS DateKey",
        "CAST(id * 13 % 70 + 1 AS INT) AS ProductKey", "CAST(xxhash64(id) & 7 AS INT) AS SegmentKey", "CAST(xxhash64(id, 1) & 15 AS INT) AS CountryKey",
    )
    warehouse.fact_layout(fact, partitions=64).write.parquet(f"{tmp_dir}/fact")
    groups = []
    for part in pq.ParquetDataset(f"{tmp_dir}/fact").fragments:
        meta = pq.ParquetFile(part.path).metadata
        for g in range(meta.num_row_groups):
            columns = [meta.row_group(g).column(c) for c in range(meta.num_columns)]
            groups.append({c.path_in_schema: (c.statistics.min, c.statistics.max) for c in columns})

    def read(**wanted) -> float:
        return sum(all(g[c][0] <= v <= g[c][1] for c, v in wanted.items()) for g in groups) / len(groups)

    assert len(groups) >= 60 and spark.read.parquet(f"{tmp_dir}/fact").count() == 40_000
    assert read(DateKey=20230615, ProductKey=12) < 0.4 and read(SegmentKey=2, CountryKey=9) < 0.4  # the others are skipped


def test_branching_jobs_clean_the_feed_once(spark, sf_small):
    for job in (transactions.dashboard_metrics, transactions.dax_measures, transactions.regional_variance_stddev):
        assert "raw_transactions" not in "".join(job(spark, sf_small).inputFiles())
