"""Published warehouse versions: one switch for all tables, repairs, restatements and audit history."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from finmart.operators import audit, kpis, warehouse
from finmart.plans import refresh, warehouse_load
from finmart.plans import sales as sales_plans
from finmart.sources import publish, versions
from finmart.sources.tables import read_table
from tests.fixtures import golden_feed, sale_frame, sale_line, sale_references

LOADED = "2025-01-01 00:00:00"


def database() -> str:
    return f"test_{uuid.uuid4().hex}"


def built(spark, lines) -> warehouse.Warehouse:
    dims = warehouse_load.written_dimensions(warehouse.build_dimensions(lines, *sale_references(spark), LOADED), "test")
    return dims._replace(fact_sales=warehouse.wh_fact_sales(lines, dims, LOADED))


def test_run_keys_follow_rows_and_library(spark, sf_small, tmp_dir, monkeypatch):
    feed = read_table(spark, sf_small, "raw_transactions")
    frames = [feed, feed.where("_row_id % 2 = 0"), feed.where("_row_id % 2 = 1"), feed.withColumn("memo", F.lit("x"))]
    keys = [publish.input_fingerprint(f) for f in frames]
    assert len(set(keys)) == 4 and publish.input_fingerprint(feed.repartition(3)) == keys[0]
    odd, even = (refresh.stage_one(spark, golden_feed(spark).where(f"_row_id % 2 = {k}"), tmp_dir) for k in (1, 0))
    ids = [{r.transaction_id for r in refresh.read_cleaned_text(spark, o["cleaned"]).collect()} for o in (odd, even)]
    assert ids == [{"T2", "T4", "T5", "T7"}, {"T1", "T3", "T6"}]
    monkeypatch.setattr(publish, "__version__", "later")
    assert publish.input_fingerprint(feed) not in keys


def test_stopped_run_is_not_read(spark, tmp_dir):
    def stopped(path):
        spark.range(5).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        publish.write_committed(spark, tmp_dir, "out", "k", stopped)
    assert publish.committed_folders(spark, tmp_dir, "out") == []
    folders = {publish.write_committed(spark, tmp_dir, "out", "k", lambda p: spark.range(3).write.parquet(p)) for _ in range(2)}
    assert folders == set(publish.committed_folders(spark, tmp_dir, "out")) and spark.read.parquet(*folders).count() == 3


def test_all_tables_switch_at_once(spark, tmp_dir):
    name, frames = database(), {"A": spark.range(4), "B": spark.range(2)}
    first = versions.add_version(spark, tmp_dir, "one", {t: {"x": load} for t, load in versions.write_loads(frames, tmp_dir).items()})
    versions.register_views(spark, name, tmp_dir, first)
    versions.register_views(spark, f"{name}_first", tmp_dir, first, fixed=True)

    def sizes(db):
        return spark.table(f"{db}.A").count(), spark.table(f"{db}.B").count()

    more, fewer = (versions.write_load(spark.range(n), tmp_dir, t) for n, t in ((3, "A"), (1, "B")))
    assert sizes(name) == (4, 2)  # written, but no version names them
    both = spark.sql(f"SELECT * FROM {name}.A JOIN {name}.B USING (id)")
    versions.add_version(spark, tmp_dir, "two", {"A": first.tables["A"] | {"y": more}, "B": {"x": fewer}})
    assert sizes(name) == (7, 1) and sizes(f"{name}_first") == (4, 2) and both.count() == 2
    assert versions.read_version(spark, tmp_dir, first, "B").count() == 2


def test_quarantined_sales_are_repaired_and_move(spark, tmp_dir):
    lines = [
        sale_line(1),
        sale_line(2, gross_sales=None, profit=None),
        sale_line(3, discounts=None, net_sales=None),  # net sales from profit and cost
        sale_line(4, discounts=None, net_sales=None, profit=None),  # nothing tells the discount
        sale_line(5, cogs=None, segment_name=None),  # complete, but without a segment
        sale_line(6, units_sold=10**9, sale_price=10**9, gross_sales=None),  # too large for the fact
        sale_line(7, units_sold=-3, sale_price=Decimal("0.15"), gross_sales=None, discounts=0, net_sales=None, profit=None),
    ]
    db = database()
    version = warehouse_load.publish_sales_warehouse(spark, sale_frame(spark, lines), *sale_references(spark), tmp_dir, db, LOADED)
    repaired = warehouse_load.reload_quarantined_sales(spark, tmp_dir, version)
    found = {r.sale_id: tuple(r)[1:] for r in warehouse_load.reload_report(spark, tmp_dir, version, repaired).collect()}
    assert {k: v[0] for k, v in found.items()} == {2: "loaded", 3: "loaded", 4: "kept", 5: "kept", 6: "kept", 7: "loaded"}
    assert [float(x) for x in found[2][1:]] == [50, 5, 45, 20, 25] == [float(x) for x in found[3][1:]]
    assert found[5][4] is None and found[6][1] is None  # kept as stored
    assert [float(x) for x in found[7][1:]] == [-0.45, 0, -0.45, 20, -20.45]

    def ids(table):
        return sorted(r.sale_id for r in spark.table(f"{db}.{table}").collect())

    assert (ids("FactSales"), ids("FactSalesQuarantine")) == ([1, 2, 3, 7], [4, 5, 6])
    again = warehouse_load.reload_quarantined_sales(spark, tmp_dir, version)
    assert again == repaired and warehouse_load.reload_quarantined_sales(spark, tmp_dir, repaired) == repaired
    assert (ids("FactSales"), ids("FactSalesQuarantine")) == ([1, 2, 3, 7], [4, 5, 6])


def test_findings_of_loads_are_kept(spark, tmp_dir):
    lines = sale_frame(spark, [sale_line(1), sale_line(2, country_name=None), sale_line(3, country_name=None)])
    refs = sale_references(spark)
    for part, name in ((lines.where("sale_id < 3"), "a"), (lines, "b"), (lines.where("sale_id < 2"), "a")):
        version = warehouse_load.load_warehouse(spark, part, *refs, tmp_dir, LOADED, name)
    rows = versions.read_version(spark, tmp_dir, version, "AuditFindings").collect()
    assert sorted(tuple(r) for r in rows) == [
        ("b", "column", "FactSales", "CountryKey", "not_null", 2, 3),
        ("b", "foreign_key", "FactSales", "CountryKey", "missing", 2, 3),
    ]


def test_loads_in_turn_build_only_new_sales(spark, tmp_dir, monkeypatch):
    long = "x" * 60  # longer than a category may be
    loads = {
        "a": [sale_line(1), sale_line(2, country_name=None), sale_line(3, product_category=None)],
        "b": [sale_line(4, product_category=long), sale_line(5, product_name="New", sale_date=dt.date(2023, 1, 2)), sale_line(6, segment_name=None)],
        "c": [sale_line(7)],
    }
    refs, sizes, build = sale_references(spark), [], warehouse.wh_fact_sales
    frames = {name: sale_frame(spark, rows) for name, rows in loads.items()}
    monkeypatch.setattr(warehouse, "wh_fact_sales", lambda sales, *a, **k: sizes.append(sales.count()) or build(sales, *a, **k))
    version = warehouse_load.load_in_turn(spark, frames, *refs, tmp_dir, LOADED)
    assert sizes == [3, 3, 1]
    found = {tuple(r) for r in versions.read_version(spark, tmp_dir, version, "AuditFindings").collect()}
    want, rows = set(), []
    for name, new in loads.items():
        rows += new
        want |= {(name, *r) for r in audit.findings(built(spark, sale_frame(spark, rows))).collect()}
    assert found == want and {r[0] for r in found} == set(loads)
    sizes.clear()
    again = warehouse_load.load_in_turn(spark, frames, *refs, tmp_dir, LOADED)
    assert sizes == [] and again.tables == version.tables
    keys = warehouse_load.published_tables(spark, tmp_dir, version).fact_sales.select("SalesKey", "sale_id").collect()
    assert sorted(r.sale_id for r in keys) == [1, 3, 4, 5, 7] and len({r.SalesKey for r in keys}) == 5


def test_restated_months(spark, tmp_dir):
    june, july = dt.date(2024, 6, 3), dt.date(2024, 7, 3)
    first = [sale_line(1), sale_line(2, sale_date=june), sale_line(3, sale_date=july)]
    later = [sale_line(4), sale_line(5, sale_date=july), sale_line(6, sale_date=june, country_name="Uganda")]
    view = [kpis.financial_kpis(built(spark, sale_frame(spark, rows))) for rows in (first, first + later)]
    found = {(r.MonthName, r.CountryName): tuple(r)[5:] for r in kpis.kpi_restatements(*view, closed_before="2024-07").collect()}
    assert found == {("March", "Kenya"): (45, 90, 25, 50), ("June", "Uganda"): (None, 45, None, 25)}


def test_view_ratios_and_defaults(spark, tmp_dir):
    lines = [
        sale_line(1),
        sale_line(2, product_name="Zero", gross_sales=0, discounts=0, net_sales=0),
        sale_line(3, product_name="Back", gross_sales=-50, discounts=-5, net_sales=-45, cogs=-20, profit=-25),
        sale_line(4, product_name="Loss", net_sales=40, profit=-10, discounts=10),
    ]
    want = {"Atlas": (25 / 45, 0.1, 20 / 45), "Zero": (0, 0, 0), "Back": (25 / 45, 0.1, 20 / 45), "Loss": (-0.25, 0.2, 0.5)}
    db, frame = database(), sale_frame(spark, lines)
    warehouse_load.publish_sales_warehouse(spark, frame, *sale_references(spark), tmp_dir, db, LOADED)
    for view in (spark.table(f"{db}.FinancialKPIs"), kpis.financial_kpis(built(spark, frame))):
        found = {r.ProductName: (r.ProfitMargin, r.DiscountPercentage, r.LossRatio) for r in view.collect()}
        assert {k: pytest.approx(v) for k, v in want.items()} == found
    bare = built(spark, frame.drop("discounts")).fact_sales.where("sale_id = 1").first()
    assert bare.Discounts == 0


def test_audit_reports_measures_out_of_range(spark):
    lines = sale_frame(spark, [sale_line(1), sale_line(2)]).withColumn("profit", F.expr("IF(sale_id = 2, 1e17BD, profit)").cast("decimal(20,2)"))
    wh = built(spark, lines)
    assert [tuple(r) for r in audit.audit_columns(wh).collect()] == [("FactSales", "Profit", "decimal_range", 1)]
    assert [r.sale_id for r in warehouse.published_fact(wh.fact_sales).collect()] == [1]


def test_profit_bridge(spark):
    last = dt.date(2023, 5, 1)
    lines = [
        sale_line(1, sale_date=last),
        sale_line(2, units_sold=20, sale_price=6, gross_sales=120, discounts=20, net_sales=100, cogs=60, profit=40),
        sale_line(3, product_name="New"),
        sale_line(4, product_name="Old", sale_date=last),
    ]
    found = {r.ProductName: [float(x) for x in tuple(r)[2:]] for r in kpis.profit_bridge(built(spark, sale_frame(spark, lines))).collect()}
    # ten more units at 2.50 each; 20 units sold 1.00 dearer, with 0.50 more discount and 1.00 more cost
    assert found == {"Atlas": [25, 40, 25, 20, -10, -20], "New": [0, 25, 25, 0, 0, 0], "Old": [25, 0, -25, 0, 0, 0]}


def test_publishing_a_data_folder_twice(spark, sf_small):
    counts = [{r.table_name: r.n_rows for r in sales_plans.publish_sales_warehouse(spark, sf_small).collect()} for _ in range(2)]
    assert counts[0] == counts[1]
    assert counts[0]["FactSales"] + counts[0]["FactSalesQuarantine"] == read_table(spark, sf_small, "sale_records").count()
