"""Sales warehouse jobs and reports, each taking (spark, data folder).

Inputs: ``sale_records``, ``discount_bands``, ``country_ref``,
``segment_ref`` and ``product_changes`` parquet tables in the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.functions.dates import utc_date
from finmart.operators import audit, kpis, models, sales_reports, sketches, warehouse
from finmart.plans import warehouse_load
from finmart.sources.publish import input_fingerprint
from finmart.sources.tables import read_table
from finmart.sources.versions import Version
from finmart.sources.workspace import job_dir, materialize

# Load times stamped on warehouse rows when the caller gives none: the
# first load, and a later load (second batch, dimension upsert).
DEFAULT_LOAD_TS = "2025-01-01 00:00:00"
LATER_LOAD_TS = "2025-02-01 00:00:00"
DATABASE = "finmart_sales"


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sale_records")


def view_input(spark: SparkSession, data_dir: str, load_ts: str = DEFAULT_LOAD_TS) -> warehouse.Warehouse:
    """The warehouse as the KPI views and most audits read it: dimensions written, the fact without SalesKey."""
    refs = _references(spark, data_dir)
    dims = warehouse_load.written_dimensions(warehouse.build_dimensions(sales(spark, data_dir), *refs, load_ts), "wh")
    return dims._replace(fact_sales=warehouse.wh_fact_sales(sales(spark, data_dir), dims, load_ts, with_key=False))


def build(spark: SparkSession, data_dir: str, load_ts: str = DEFAULT_LOAD_TS) -> warehouse.Warehouse:
    """All six warehouse tables, each written once under the checkpoint folder."""
    wh = view_input(spark, data_dir, load_ts)
    return wh._replace(fact_sales=materialize(warehouse.wh_fact_sales(sales(spark, data_dir), wh, load_ts), "wh-fact_sales"))


def wh_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.wh_dim_date(sales(spark, data_dir))


def wh_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.wh_dim_product(sales(spark, data_dir), DEFAULT_LOAD_TS)


def wh_dim_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.wh_dim_segment(sales(spark, data_dir), read_table(spark, data_dir, "segment_ref"), DEFAULT_LOAD_TS)


def wh_dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.wh_dim_country(sales(spark, data_dir), read_table(spark, data_dir, "country_ref"))


def wh_dim_discount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.wh_dim_discount_band(read_table(spark, data_dir, "discount_bands"))


def wh_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return build(spark, data_dir).fact_sales


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_primary_keys(build(spark, data_dir))


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_foreign_keys(view_input(spark, data_dir))


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_columns(build(spark, data_dir))


def financial_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.financial_kpis(view_input(spark, data_dir))


def financial_kpis_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.financial_kpis_collated(view_input(spark, data_dir))


def kpi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = view_input(spark, data_dir)
    return kpis.kpi_reconciliation(sales(spark, data_dir), wh, kpis.financial_kpis(wh))


def kpi_by_discount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_by_discount_band(view_input(spark, data_dir))


def kpi_by_country_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_by_country_region(view_input(spark, data_dir))


def kpi_yearly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_yearly_rollup(view_input(spark, data_dir))


def segment_month_net_sales_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.segment_month_net_sales_pivot(view_input(spark, data_dir))


def product_sales_mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.product_sales_mom_growth(view_input(spark, data_dir))


def ytd_profit_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.ytd_profit_by_country(view_input(spark, data_dir))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.top_products_by_country(view_input(spark, data_dir))


def country_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.country_sales_share(view_input(spark, data_dir))


def late_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_reports.late_sales_report(sales(spark, data_dir))


def name_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_reports.name_variant_report(sales(spark, data_dir))


def reference_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_reports.reference_coverage_report(
        sales(spark, data_dir), read_table(spark, data_dir, "segment_ref"), read_table(spark, data_dir, "country_ref")
    )


def product_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_reports.product_category_conflicts(sales(spark, data_dir))


def product_category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.product_category_history(read_table(spark, data_dir, "product_changes"))


def _references(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in ("discount_bands", "country_ref", "segment_ref")]


def _publish(spark: SparkSession, data_dir: str, lines: DataFrame, job: str, database: str) -> Version:
    return warehouse_load.publish_sales_warehouse(
        spark, lines, *_references(spark, data_dir), job_dir(spark, job), database, DEFAULT_LOAD_TS
    )


def publish_sales_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, audit and publish the warehouse; one row per published table with its rows."""
    version = _publish(spark, data_dir, sales(spark, data_dir), "warehouse", DATABASE)
    return warehouse_load.table_counts(spark, job_dir(spark, "warehouse"), version)


def kpi_restatement_report(spark: SparkSession, data_dir: str, cutoff: str = warehouse_load.DEFAULT_BATCH_CUTOFF) -> DataFrame:
    """KPI figures of months before ``cutoff`` that later loads changed.

    The sale lines loaded before the cutoff are published first, then all of them.
    Both states of the KPI view are read from their databases.
    """
    job, database = "restated-warehouse", f"{DATABASE}_restated"
    lines = sales(spark, data_dir)
    earlier = _publish(spark, data_dir, lines.where(warehouse_load.loaded_before(cutoff)), job, database)
    warehouse_load.register_warehouse(spark, f"{database}_before", job_dir(spark, job), earlier, fixed=True)
    _publish(spark, data_dir, lines, job, database)
    before, after = (spark.table(f"{d}.{warehouse_load.KPI_VIEW}") for d in (f"{database}_before", database))
    return kpis.kpi_restatements(before, after, closed_before=cutoff[:7])


def reload_quarantined_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quarantined sale line with the measures it was loaded with or, if it can't be repaired, kept with."""
    job = "repaired-warehouse"
    version = _publish(spark, data_dir, sales(spark, data_dir), job, f"{DATABASE}_repaired")
    repaired = warehouse_load.reload_quarantined_sales(spark, job_dir(spark, job), version)
    return warehouse_load.reload_report(spark, job_dir(spark, job), version, repaired)


def warehouse_audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit findings of the warehouse after each quarter's loads, every state published in turn."""
    root, database, lines = job_dir(spark, "audited-warehouse"), f"{DATABASE}_audited", sales(spark, data_dir)
    refs = _references(spark, data_dir)
    day = utc_date(F.col("loaded_at"))
    by_load = materialize(lines.withColumn("load", F.concat(F.year(day), F.lit("-Q"), F.quarter(day))), "sales-by-load", by=["load"])
    names = [name for (name,) in by_load.select("load").distinct().orderBy("load").collect()]  # a few for each year
    loads = {name: by_load.where(F.col("load") == name).drop("load") for name in names}
    if loads:
        version = warehouse_load.load_in_turn(spark, loads, *refs, root, DEFAULT_LOAD_TS)
    else:
        version = warehouse_load.load_warehouse(spark, lines, *refs, root, DEFAULT_LOAD_TS)
    warehouse_load.register_warehouse(spark, database, root, version)
    return spark.table(f"{database}.{warehouse_load.FINDINGS}").where(F.col("version").isin(*loads))


def database_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the published warehouse as files for the project's database; returns the rows it would refuse, and why."""
    root = job_dir(spark, "warehouse")
    version = _publish(spark, data_dir, sales(spark, data_dir), "warehouse", DATABASE)
    return warehouse_load.refused_rows(spark, warehouse_load.write_database_files(spark, root, version))


def category_sales_as_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per product category, as classified when sold and as classified now."""
    return kpis.category_sales_as_classified(view_input(spark, data_dir), read_table(spark, data_dir, "product_changes"))


def profit_bridge_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's yearly profit change by volume, price, discounts and unit costs."""
    return kpis.profit_bridge(view_input(spark, data_dir))


def fact_sales_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact after loading the sale lines in two batches split by load time."""
    folders = warehouse_load.load_in_batches(
        spark,
        sales(spark, data_dir),
        read_table(spark, data_dir, "discount_bands"),
        read_table(spark, data_dir, "country_ref"),
        read_table(spark, data_dir, "segment_ref"),
        job_dir(spark, "fact-append"),
        DEFAULT_LOAD_TS,
        LATER_LOAD_TS,
    )
    return warehouse_load.read_fact(spark, folders)


def product_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension after merging the delivered category changes."""
    s = sales(spark, data_dir)
    changes = read_table(spark, data_dir, "product_changes")
    dim = warehouse.wh_dim_product(s, DEFAULT_LOAD_TS)
    folder = warehouse_load.upsert_products(
        spark, dim, changes, job_dir(spark, "product-upsert"), input_fingerprint(s, changes, parameters=LATER_LOAD_TS), LATER_LOAD_TS
    )
    return spark.read.parquet(folder)


def approx_net_sales_quantiles_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: approximate p50, p90 and p99 of net sales (rank error 0.1%)."""
    return sketches.approx_quantiles_by(
        sales(spark, data_dir), "product_name", "net_sales", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], cast="decimal(18,2)"
    )


def net_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net sales per country for the next quarter from the linear trend."""
    return models.net_sales_forecast(sales(spark, data_dir))
