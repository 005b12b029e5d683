"""CSV feed reader and the collated KPI view."""

from __future__ import annotations

import csv
import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from finmart.operators import kpis, reports, warehouse
from finmart.plans import refresh
from finmart.plans import sales as sales_plans
from finmart.sources.csv_feed import read_feed_csv
from finmart.sources.publish import input_fingerprint
from finmart.sources.tables import read_table
from tests.fixtures import FEED_HEADER, GOLDEN_ROWS, golden_feed


def test_feed_csv_tokens_order_and_spaces(spark, tmp_dir):
    # Made-up feed in two files, columns in a different order per file set.
    os.makedirs(tmp_dir, exist_ok=True)
    header = '"memo","_row_id","transaction_id","segment","budget_amount"\n'
    with open(os.path.join(tmp_dir, "a.csv"), "w") as f:
        f.write(header + '"line one\nline two","0","T1"," retail ","1 000,00"\n"","1","N/A","NA","nan"\n')
    with open(os.path.join(tmp_dir, "b.csv"), "w") as f:
        f.write(header + '"say ""hi""","2","T2","None ","NULL"\n')
    rows = {r._row_id: r for r in read_feed_csv(spark, tmp_dir).collect()}
    assert rows[0].memo == "line one\nline two" and rows[0].segment == " retail " and rows[0].budget_amount == "1 000,00"
    assert rows[1].memo is None and rows[1].transaction_id is None and rows[1].segment is None and rows[1].budget_amount is None
    assert rows[2].memo == 'say "hi"' and rows[2].segment == "None " and rows[2].budget_amount is None
    assert dict(read_feed_csv(spark, tmp_dir).dtypes)["_row_id"] == "bigint"


def test_collated_view_merges_case_and_accents(spark):
    d = dt.date(2024, 5, 2)
    sales = spark.createDataFrame(
        [
            (1, d, "Vault Prime", "Corporate", "Côte d'Ivoire", Decimal("1.00")),
            (2, d, "VAULT PRIME", "Corporate", "Cote d'Ivoire", Decimal("2.00")),
            (3, d, "Vault Prime ", "Corporate", "Côte d'Ivoire", Decimal("4.00")),
        ],
        "sale_id long, sale_date date, product_name string, segment_name string, country_name string, discount_pct decimal(5,2)",
    ).withColumns(
        {
            "product_category": F.lit(None).cast("string"),
            **{c: F.lit(Decimal("10.00")).cast("decimal(18,2)") for c in
               ("units_sold", "manufacturing_price", "sale_price", "gross_sales", "discounts", "net_sales", "cogs", "profit")},
        }
    )
    bands = spark.createDataFrame([(1, "Any", Decimal("0.00"), Decimal("100.00"))], "band_id int, band_name string, min_discount decimal(5,2), max_discount decimal(5,2)")
    ref = spark.createDataFrame([("Côte d'Ivoire", "CIV", "West Africa")], "country_name string, country_code string, region string")
    seg = spark.createDataFrame([("Corporate", None)], "segment_name string, segment_description string")
    load_ts = "2025-01-01 00:00:00"
    wh = warehouse.build_dimensions(sales, bands, ref, seg, load_ts)
    wh = wh._replace(fact_sales=warehouse.wh_fact_sales(sales, wh, load_ts))
    exact = kpis.financial_kpis(wh).collect()
    collated = kpis.financial_kpis_collated(wh).collect()
    assert len(exact) == 3
    assert sorted((r.ProductName.strip().lower(), float(r.TotalSales)) for r in collated) == [("vault prime", 10.0), ("vault prime", 20.0)]
    assert {r.MonthName for r in collated} == {"May"}


def test_plain_csv_files_go_through_both_stages(spark, tmp_dir):
    # The made-up feed as plain CSV: no row ids, two files with their columns in different orders.
    for name, rows, step in (("a.csv", GOLDEN_ROWS[:5], 1), ("b.csv", GOLDEN_ROWS[5:], -1)):
        with open(f"{tmp_dir}/{name}", "w", newline="") as f:
            csv.writer(f).writerows([r[::step] for r in [FEED_HEADER, *rows]])
    feed = read_feed_csv(spark, tmp_dir)
    ids = [r.transaction_id for r in feed.orderBy("_row_id").collect()]
    assert ids == [r[0] for r in GOLDEN_ROWS]
    out = refresh.end_to_end(spark, feed, f"{tmp_dir}/out")
    want = refresh.end_to_end(spark, golden_feed(spark), f"{tmp_dir}/want")
    assert refresh.read_metrics(spark, out["metrics"]).collect() == refresh.read_metrics(spark, want["metrics"]).collect()
    rows = [refresh.read_cleaned_text(spark, o["cleaned"]).drop("_row_id").collect() for o in (out, want)]
    assert sorted(map(repr, rows[0])) == sorted(map(repr, rows[1]))


def test_feed_files_are_read_without_sorting_them(spark, tmp_dir):
    # A file whose cells may hold line breaks is read by one task, which must not gather the file's rows in memory.
    for name in "ab":
        with open(f"{tmp_dir}/{name}.csv", "w", newline="") as f:
            csv.writer(f).writerows([FEED_HEADER, *GOLDEN_ROWS])
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = read_feed_csv(spark, tmp_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "SortAggregate" not in plan


def test_run_key_covers_every_input_and_parameter(spark, sf_small):
    files = [read_table(spark, sf_small, n) for n in ("sale_records", "discount_bands")]
    one, other = (spark.createDataFrame([(i, "x")], "a int, b string") for i in (1, 2))
    keys = [input_fingerprint(*x, parameters=p) for x, p in (
        (files, ""), (files, "t1"), (files[:1], ""), ([one], ""), ([other], ""), ([files[0], one], ""))]
    assert len(set(keys)) == len(keys) and input_fingerprint(*files) == keys[0]


def test_published_tables_and_regional_kpis(spark, sf_small):
    sales_plans.publish_sales_warehouse(spark, sf_small)
    view = spark.table(f"{sales_plans.DATABASE}.FinancialKPIs")
    months = ["Year", "MonthName"]
    by_month, by_region = (
        {tuple(r) for r in df.groupBy(*months).agg(F.sum("TotalSales"), F.sum("TotalCOGS")).collect()}
        for df in (view, sales_plans.kpi_by_country_region(spark, sf_small))
    )
    assert by_month == by_region and by_month


def test_monthly_retention_counts_a_customer_once(spark):
    rows = [("C1", "2024-01-03", 0), ("C1", "2024-01-09", 1), ("C2", "2024-01-09", 0), ("C1", "2024-02-01", 0)]
    fact = spark.createDataFrame(rows, "customer_id string, date string, churn_flag int").withColumn("date", F.to_date("date"))
    found = {r.month_year: (r.n_customers, r.n_churned, r.retention_rate) for r in reports.customer_retention_trend(fact).collect()}
    assert found == {"2024-01": (2, 1, 0.5), "2024-02": (1, 0, 1.0)}
