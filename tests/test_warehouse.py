"""Warehouse builds, audits, upserts and the two-batch append."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from finmart.operators import audit, kpis, warehouse
from finmart.plans import sales as sales_plans
from finmart.plans import warehouse_load
from finmart.sources.tables import read_table

T0 = "2025-01-01 00:00:00"
T1 = "2025-02-01 00:00:00"


@pytest.fixture(scope="module")
def wh(spark, sf_small):
    return sales_plans.build(spark, sf_small)


def test_one_fact_row_per_sale_line(spark, sf_small, wh):
    sales = read_table(spark, sf_small, "sale_records")
    assert wh.fact_sales.count() == sales.count()
    assert wh.fact_sales.select("SalesKey").distinct().count() == sales.count()
    totals = wh.fact_sales.agg(F.sum("NetSales"), F.sum("Profit")).first()
    expected = sales.agg(F.sum("net_sales"), F.sum("profit")).first()
    assert tuple(totals) == tuple(expected)


def test_keys_are_dense_and_positive(wh):
    for df, key in [(wh.dim_product, "ProductKey"), (wh.dim_segment, "SegmentKey"), (wh.dim_country, "CountryKey")]:
        keys = sorted(r[0] for r in df.select(key).collect())
        assert keys == list(range(1, len(keys) + 1))


def test_correct_build_audits_clean(wh):
    pk = {r.table_name: (r.n_missing_keys, r.n_repeated_keys) for r in audit.audit_primary_keys(wh).collect()}
    assert all(v == (0, 0) for v in pk.values()) and len(pk) == 6
    fk = {r.fk_column: r.n_orphans for r in audit.audit_foreign_keys(wh).collect()}
    assert set(fk.values()) == {0}


def test_audits_find_injected_violations(spark, wh):
    # Made-up damage: a repeated product key, an orphan country key, a long band name.
    dup = wh.dim_product.limit(1)
    bad_fact = wh.fact_sales.withColumn("CountryKey", F.when(F.col("SalesKey") == 1, F.lit(99999)).otherwise(F.col("CountryKey")))
    bands = wh.dim_discount_band.withColumn(
        "BandName", F.when(F.col("DiscountBandKey") == 1, F.lit("x" * 21)).otherwise(F.col("BandName"))
    )
    broken = wh._replace(dim_product=wh.dim_product.unionByName(dup), fact_sales=bad_fact, dim_discount_band=bands)
    pk = {r.table_name: r.n_repeated_keys for r in audit.audit_primary_keys(broken).collect()}
    assert pk["DimProduct"] == 1
    fk = {r.fk_column: r.n_orphans for r in audit.audit_foreign_keys(broken).collect()}
    assert fk["CountryKey"] == 1
    cols = {(r.table_name, r.column_name, r.rule): r.n_violations for r in audit.audit_columns(broken).collect()}
    assert cols[("DimDiscountBand", "BandName", "max_length")] == 1


def test_band_lookup_is_inclusive(spark):
    bands = spark.createDataFrame(
        [(1, "None", Decimal("0.00"), Decimal("0.00")), (2, "Low", Decimal("0.01"), Decimal("4.00")), (3, "Medium", Decimal("4.01"), Decimal("8.00"))],
        "band_id int, band_name string, min_discount decimal(5,2), max_discount decimal(5,2)",
    )
    dim = warehouse.wh_dim_discount_band(bands)
    lines = spark.createDataFrame(
        [(Decimal("0.00"),), (Decimal("0.01"),), (Decimal("4.00"),), (Decimal("4.01"),), (Decimal("9.00"),), (None,)],
        "discount_pct decimal(5,2)",
    )
    got = lines.withColumn("cents", (F.col("discount_pct") * 100).cast("int")).join(warehouse.band_cents(dim), "cents", "left")
    assert sorted((str(r.discount_pct), r.DiscountBandKey) for r in got.collect()) == sorted(
        [("0.00", 1), ("0.01", 2), ("4.00", 2), ("4.01", 3), ("9.00", None), ("None", None)]
    )


def test_absent_band_bounds_default_to_zero(spark):
    bands = spark.createDataFrame([(1, "Flat")], "band_id int, band_name string")
    row = warehouse.wh_dim_discount_band(bands).first()
    assert row.MinDiscount == Decimal("0.00") and row.MaxDiscount == Decimal("0.00")


def test_dim_date_calendar(spark):
    sales = spark.createDataFrame([(dt.date(2024, 2, 27),), (dt.date(2024, 3, 2),), (None,)], "sale_date date")
    rows = {r.DateKey: r for r in warehouse.wh_dim_date(sales).collect()}
    assert sorted(rows) == [20240227, 20240228, 20240229, 20240301, 20240302]
    leap = rows[20240229]
    assert (leap.MonthName, leap.DayOfWeek, leap.DayOfWeekName, leap.IsWeekend, leap.Quarter) == ("February", 5, "Thursday", False, 1)
    assert rows[20240302].IsWeekend and rows[20240302].DayOfWeekName == "Saturday"


def test_product_upsert_is_idempotent(spark, sf_small):
    sales = read_table(spark, sf_small, "sale_records")
    changes = read_table(spark, sf_small, "product_changes")
    dim = warehouse.wh_dim_product(sales, T0)
    once = warehouse.product_upsert(dim, changes, T1)
    twice = warehouse.product_upsert(once, changes, "2025-03-01 00:00:00")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    before = {r.ProductName: r for r in dim.collect()}
    for r in once.collect():
        if r.ProductName in before:
            b = before[r.ProductName]
            assert r.ProductKey == b.ProductKey and r.CreatedDate == b.CreatedDate
            assert (r.ModifiedDate != b.ModifiedDate) == (r.ProductCategory != b.ProductCategory)
    assert once.select("ProductKey").distinct().count() == once.count()


def test_two_batch_append(spark, sf_small, tmp_dir):
    sales = read_table(spark, sf_small, "sale_records")
    args = [read_table(spark, sf_small, n) for n in ("discount_bands", "country_ref", "segment_ref")]
    folders = warehouse_load.load_in_batches(spark, sales, *args, tmp_dir, T0, T1)
    fact = warehouse_load.read_fact(spark, folders)
    assert fact.count() == sales.count() == fact.select("SalesKey").distinct().count()
    b1 = fact.where(F.col("RecordCreated") == F.to_timestamp(F.lit(T0)))
    b2 = fact.where(F.col("RecordCreated") == F.to_timestamp(F.lit(T1)))
    assert b1.agg(F.max("SalesKey")).first()[0] < b2.agg(F.min("SalesKey")).first()[0]
    again = warehouse_load.load_in_batches(spark, sales, *args, tmp_dir, T0, T1)
    assert again == folders and warehouse_load.read_fact(spark, again).count() == sales.count()


def test_view_totals_equal_published_fact(wh):
    view = kpis.financial_kpis(wh)
    fact = warehouse.published_fact(wh.fact_sales)
    assert view.agg(F.sum("TotalSales")).first()[0] == fact.agg(F.sum("NetSales")).first()[0]
    rollup = {(r.level, r.Year, r.SegmentName): r.total_sales for r in kpis.kpi_yearly_rollup(wh).collect()}
    total = rollup[("total", None, None)]
    assert sum(v for (lvl, _, _), v in rollup.items() if lvl == "year") == total
