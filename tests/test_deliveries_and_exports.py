"""Sale files, feed refreshes, database files and reclassified products, on invented rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from finmart.operators import cleaning, kpis, warehouse
from finmart.plans import refresh, warehouse_load
from finmart.sources import versions
from finmart.sources.sinks import write_csv, write_database_rows
from tests.fixtures import golden_feed, sale_frame, sale_line, sale_references

LOADED = "2025-01-01 00:00:00"


def day(month: int, d: int) -> dt.datetime:
    return dt.datetime(2024, month, d, tzinfo=dt.timezone.utc)


def test_sales_by_category_then_and_now(spark):
    lines = [
        sale_line(1, sale_date=dt.date(2024, 3, 4)),  # before the first change: category of the dimension
        sale_line(2, sale_date=dt.date(2024, 3, 5)),  # the change at midnight counts
        sale_line(3, sale_date=dt.date(2024, 3, 9)),  # changed to none
        sale_line(4, product_name="Still", net_sales=7, profit=1),
        sale_line(5, sale_date=dt.date(2024, 4, 1), profit=None),  # not published
    ]
    changes = [(1, "Atlas", "Loans", day(3, 5)), (1, "Atlas", "Loans", day(3, 5)), (2, "Atlas", None, day(3, 8)), (3, "ATLAS", "Other", day(3, 1))]
    frame = sale_frame(spark, lines)
    dims = warehouse.build_dimensions(frame, *sale_references(spark), LOADED)
    wh = dims._replace(fact_sales=warehouse.wh_fact_sales(frame, dims, LOADED))
    changed = spark.createDataFrame(changes, "change_id long, product_name string, product_category string, changed_at timestamp")
    found = {(r.month_year, r.ProductCategory): tuple(map(int, tuple(r)[2:])) for r in kpis.category_sales_as_classified(wh, changed).collect()}
    assert found == {
        ("2024-03", "Cards"): (52, 7, 26, 1),
        ("2024-03", "Loans"): (45, 0, 25, 0),
        ("2024-03", None): (45, 135, 25, 75),
    }
    assert kpis.category_sales_as_classified(wh, changed.limit(0)).where("sales_then <> sales_now").count() == 0


def test_feed_refresh_lists_what_changed(spark, tmp_dir):
    raw = golden_feed(spark)
    first = refresh.publish_feed(spark, raw.where("_row_id < 3"), tmp_dir)
    last = refresh.publish_feed(spark, raw, tmp_dir)
    assert refresh.publish_feed(spark, raw.where("_row_id < 3"), tmp_dir) == first and versions.find_version(spark, tmp_dir) == last
    before, now, changes = (
        {r.transaction_id: r for r in versions.read_version(spark, tmp_dir, v, t).collect()}
        for v, t in ((first, refresh.FEED), (last, refresh.FEED), (last, refresh.FEED_CHANGES))
    )
    assert {k: (r.change, r.changed_columns) for k, r in changes.items()} == {
        **{k: ("added", None) for k in ("T4", "T5", "T6", "T7")},
        "T3": ("changed", "date,cost"),  # both were missing and take their fill values from all rows
    }
    columns = cleaning.clean_transactions(raw).columns
    assert {**before, **{k: tuple(r[c] for c in columns) for k, r in changes.items()}} == now


def test_feed_changes_compare_missing_and_near_values(spark):
    rows = [("a", 1.0, None), ("b", 1.0, "x"), (None, None, "x"), ("d", None, "x")]
    before = spark.createDataFrame(rows, "transaction_id string, cost double, memo string")
    after = spark.createDataFrame([("a", 1.00001, None), ("b", 1.001, None), (None, None, "y"), ("d", 0.0, "x")], before.schema)
    found = {r.transaction_id: r.changed_columns for r in refresh.feed_changes(before, after).collect()}
    assert found == {"b": "cost,memo", None: "memo", "d": "cost"}


def test_sale_files_are_added_once(spark, tmp_dir):
    lines = sale_frame(spark, [sale_line(1), sale_line(2, country_name=None), sale_line(3, product_name="New", segment_name=""), sale_line(4, discounts=None)])
    write_csv(lines.where("sale_id < 3").drop("discounts"), f"{tmp_dir}/in/a")
    write_csv(lines.where("sale_id > 2").select(*lines.columns[::-1]), f"{tmp_dir}/in/b")
    files, name = {k: f"{tmp_dir}/in/{k}" for k in "ab"}, f"test_{uuid.uuid4().hex}"
    want = [("a", 1, 1, 45, 25, 0), ("b", 2, 2, 90, 50, 5)]
    for _ in range(2):
        found = warehouse_load.load_sale_files(spark, files, *sale_references(spark), f"{tmp_dir}/wh", name, LOADED)
        assert sorted(tuple(r) for r in found.collect()) == want
    view = spark.table(f"{name}.{warehouse_load.KPI_VIEW}")
    assert {(r.ProductName, r.SegmentName, int(r.TotalDiscounts)) for r in view.collect()} == {("Atlas", "Retail", 0), ("New", "", 5)}
    keys = [r.SalesKey for t in ("FactSales", "FactSalesQuarantine") for r in spark.table(f"{name}.{t}").collect()]
    assert len(set(keys)) == 4


def test_database_files_set_refused_rows_apart(spark, tmp_dir):
    long = "N" * 51
    lines = [sale_line(1), sale_line(2, product_name=long), sale_line(3, product_name=long, product_category="D" * 51), sale_line(4, product_name='A "b", c')]
    version = warehouse_load.load_warehouse(spark, sale_frame(spark, lines), *sale_references(spark), tmp_dir, LOADED)
    folder = warehouse_load.write_database_files(spark, tmp_dir, version)
    assert warehouse_load.write_database_files(spark, tmp_dir, version) == folder
    found = {tuple(r) for r in warehouse_load.refused_rows(spark, folder).collect()}
    assert found == {
        ("DimProduct", long, "ProductName"),
        ("DimProduct", long, "ProductCategory"),
        ("FactSales", "2", "ProductKey"),
        ("FactSales", "3", "ProductKey"),
    }
    assert spark.read.text(f"{folder}/load/FactSales").count() == 2
    products = {r.value.split(",", 1)[1] for r in spark.read.text(f"{folder}/load/DimProduct").collect()}
    assert products == {f'{name},"Cards",2025-01-01 00:00:00,2025-01-01 00:00:00' for name in ('"Atlas"', '"A ""b"", c"')}


def test_database_rows_tell_missing_from_empty_text(spark, tmp_dir):
    rows = spark.createDataFrame([("", None, True, Decimal(2)), ("NULL", "a\\b", None, None)], "a string, b string, c boolean, d decimal(5,2)")
    write_database_rows(rows.withColumn("e", F.lit(None).cast("timestamp")), f"{tmp_dir}/rows")
    assert {r.value for r in spark.read.text(f"{tmp_dir}/rows").collect()} == {'"",NULL,1,2.00,NULL', '"NULL","a\\b",NULL,NULL,NULL'}
