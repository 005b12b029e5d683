"""Warehouse loads that write: publish, repair of quarantined sales, two-batch fact append, dimension upsert.

The published database is a list of versions (see ``finmart.sources.versions``):
a load writes new folders and then switches all tables at once.  A rerun with
the same input finds its version and changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.functions.sql import ident
from finmart.operators import audit, kpis, warehouse
from finmart.schemas import WAREHOUSE_TABLES
from finmart.sources.csv_feed import read_sale_csv
from finmart.sources.publish import input_fingerprint, write_committed
from finmart.sources.sinks import write_database_rows
from finmart.sources.versions import Version, add_version, find_version, read_load, read_version, register_views, write_load, write_loads
from finmart.sources.workspace import materialize

# Fact rows loaded before this instant (UTC) form the first batch of a two-batch load.
DEFAULT_BATCH_CUTOFF = "2024-07-01 00:00:00"
PUBLISHED_TABLES = ("DimDate", "DimProduct", "DimSegment", "DimCountry", "DimDiscountBand", "FactSales", "FactSalesQuarantine")
KPI_VIEW = "FinancialKPIs"
FINDINGS = "AuditFindings"
LOAD_TOTALS = (
    "load string, n_published bigint, n_quarantined bigint, view_sales decimal(28,2), view_profit decimal(28,2), view_discounts decimal(28,2)"
)
#: The column by which people know a row of each table.
ROW_NAMES = {
    "DimDate": "DateKey",
    "DimProduct": "ProductName",
    "DimSegment": "SegmentName",
    "DimCountry": "CountryName",
    "DimDiscountBand": "DiscountBandKey",
    "FactSales": "sale_id",
}
#: The part that holds all rows of a table loaded as a whole.
WHOLE = "whole"


def written_dimensions(dims: warehouse.Warehouse, name: str) -> warehouse.Warehouse:
    """The dimensions written once: they are small, and Spark then knows it and broadcasts them to the fact."""
    return dims._replace(**{f: materialize(df, f"{name}-{f}") for f, df in dims._asdict().items() if df is not None})


def register_warehouse(spark: SparkSession, database: str, root: str, version: Version, fixed: bool = False) -> None:
    """The tables of ``version`` as a database, with the KPI view defined over them."""
    register_views(spark, database, root, version, fixed)
    spark.sql(f"CREATE OR REPLACE VIEW {ident(database)}.{KPI_VIEW} AS {kpis.financial_kpis_sql(database)}")


def publish_sales_warehouse(
    spark: SparkSession,
    sales: DataFrame,
    bands: DataFrame,
    country_ref: DataFrame,
    segment_ref: DataFrame,
    root: str,
    database: str,
    load_ts: str,
) -> Version:
    """Build, audit and publish the warehouse as one database; see ``load_warehouse``."""
    version = load_warehouse(spark, sales, bands, country_ref, segment_ref, root, load_ts)
    register_warehouse(spark, database, root, version)
    return version


def load_warehouse(
    spark: SparkSession,
    sales: DataFrame,
    bands: DataFrame,
    country_ref: DataFrame,
    segment_ref: DataFrame,
    root: str,
    load_ts: str,
    load_name: str = "latest",
) -> Version:
    """Build and audit the warehouse, and make it the last version under ``root``.

    The built fact is written once and split into published rows (every key
    and measure present) and ``FactSalesQuarantine``.  The audits run on the
    built tables.  Their findings are kept under ``load_name``, beside those of
    earlier loads; a repeated load replaces its own.  All tables switch together.
    """
    name = input_fingerprint(sales, bands, country_ref, segment_ref, parameters=f"{load_ts} {load_name}")
    if found := find_version(spark, root, name):
        tables = found.tables
    else:
        dims = warehouse.build_dimensions(sales, bands, country_ref, segment_ref, load_ts)
        tables = _write_warehouse(sales, dims, root, load_ts, load_name)
    return _switch(spark, root, name, tables, load_name)


def _switch(spark: SparkSession, root: str, name: str, tables: dict[str, dict[str, str]], load_name: str) -> Version:
    """Make ``tables`` the last version, with the findings that other loads left."""
    last = find_version(spark, root)
    if last:
        tables = tables | {FINDINGS: last.tables[FINDINGS] | {load_name: tables[FINDINGS][load_name]}}
    return last if last and last.tables == tables else add_version(spark, root, name, tables)


def load_in_turn(
    spark: SparkSession,
    loads: Mapping[str, DataFrame],
    bands: DataFrame,
    country_ref: DataFrame,
    segment_ref: DataFrame,
    root: str,
    load_ts: str,
) -> Version:
    """Load named sale lines one after another, at least one load; returns the last version.

    Each load leaves a version that holds the lines of all loads up to it, as
    ``load_warehouse`` would build it from them, and the audit findings of that
    state.  Only the new lines are built and audited: rows of earlier loads
    keep their place and their keys.
    """
    version, before = None, ""
    for load, lines in loads.items():
        name = input_fingerprint(lines, bands, country_ref, segment_ref, parameters=f"{load_ts} {load} after {version and version.name}")
        if found := find_version(spark, root, name):
            tables = found.tables
        elif version is None:
            names = materialize(warehouse.name_lines(lines), "load-names")
            tables = _write_warehouse(lines, warehouse.build_dimensions(names, bands, country_ref, segment_ref, load_ts), root, load_ts, load)
        else:
            names = materialize(warehouse.name_lines(lines), "load-names")  # read for each dimension
            dims, top, n_sales = _extended(spark, root, version, names, country_ref, segment_ref, load_ts)
            dims = dims._replace(dim_product=warehouse.raise_categories(dims.dim_product, names, load_ts))
            earlier = read_version(spark, root, version, FINDINGS, before)
            new = _write_warehouse(lines, dims, root, load_ts, load, top, earlier, n_sales)
            tables = new | {t: version.tables[t] | {name: new[t][WHOLE]} for t in ("FactSales", "FactSalesQuarantine")}
        version, before = _switch(spark, root, name, tables, load), load
    return version


def _write_warehouse(
    sales: DataFrame,
    dims: warehouse.Warehouse,
    root: str,
    load_ts: str,
    load_name: str,
    start_key: int = 0,
    earlier: DataFrame | None = None,
    n_earlier: int = 0,
) -> dict[str, dict[str, str]]:
    """Write all tables, sales numbered after ``start_key``; returns the parts of each.

    Given the ``earlier`` findings, in the ``n_earlier`` sales that these are added to, the audit covers both.
    """
    frames = {t: df for t, df in dims.tables().items() if df is not None}
    loads = write_loads(frames, root)
    # read back, the dimensions are known to be small, so the fact isn't shuffled for them
    written = warehouse.Warehouse(*[read_load(df, root, t, loads[t]) for t, df in frames.items()], None)
    fact = materialize(warehouse.wh_fact_sales(sales, written, load_ts, start_key), "wh-FactSales")
    found = audit.findings(written._replace(fact_sales=fact))
    if earlier is not None:
        found = audit.add_findings(found, earlier, n_earlier + fact.count())
    split = {
        "FactSales": warehouse.fact_layout(warehouse.published_fact(fact)),
        "FactSalesQuarantine": warehouse.quarantined_fact(fact),
        FINDINGS: found.select(F.lit(load_name).alias("version"), "*").coalesce(1),
    }
    loads |= write_loads(split, root)
    return {t: {load_name if t == FINDINGS else WHOLE: load} for t, load in loads.items()}


def published_tables(spark: SparkSession, root: str, version: Version) -> warehouse.Warehouse:
    """The six warehouse tables as they stand in ``version``."""
    return warehouse.Warehouse(*[read_version(spark, root, version, t) for t in WAREHOUSE_TABLES])


def _extended(
    spark: SparkSession, root: str, version: Version, sales: DataFrame, country_ref: DataFrame, segment_ref: DataFrame, load_ts: str
) -> tuple[warehouse.Warehouse, int, int]:
    """The dimensions of ``version`` with the new names of ``sales``; its largest SalesKey and its number of sales, held ones included."""
    wh = published_tables(spark, root, version)
    used = wh.fact_sales.select("SalesKey").union(read_version(spark, root, version, "FactSalesQuarantine").select("SalesKey"))
    top, n_sales = used.agg(F.coalesce(F.max("SalesKey"), F.lit(0)), F.count(F.lit(1))).first()
    return warehouse.extend_dimensions(wh._replace(fact_sales=None), sales, country_ref, segment_ref, load_ts), top, n_sales


def add_sales(
    spark: SparkSession, sales: DataFrame, bands: DataFrame, country_ref: DataFrame, segment_ref: DataFrame, root: str, load_ts: str
) -> Version:
    """Add sale lines to the published warehouse; the rows and keys already there stay.

    Dimensions gain the new names, and the lines become a further part of
    ``FactSales`` or of the quarantine, all in one version.  Lines that were added
    before change nothing.  A warehouse that doesn't exist yet starts empty.
    """
    name = input_fingerprint(sales, parameters=load_ts)
    if done := find_version(spark, root, name):
        return done
    last = find_version(spark, root) or load_warehouse(spark, sales.limit(0), bands, country_ref, segment_ref, root, load_ts, "empty")
    dims, top, _ = _extended(spark, root, last, sales, country_ref, segment_ref, load_ts)
    new = _write_warehouse(sales, dims, root, load_ts, name, top)
    grown = {t: last.tables[t] | {name: new[t][WHOLE]} for t in ("FactSales", "FactSalesQuarantine")}
    return add_version(spark, root, name, new | grown | {FINDINGS: last.tables[FINDINGS] | new[FINDINGS]})


def load_sale_files(
    spark: SparkSession,
    files: Mapping[str, str],
    bands: DataFrame,
    country_ref: DataFrame,
    segment_ref: DataFrame,
    root: str,
    database: str,
    load_ts: str,
) -> DataFrame:
    """Load named CSV files in turn; returns the size of the fact and the totals of the KPI view after each.

    The view is defined over the empty tables, before the first file, and
    follows them from then on.
    """
    refs = (bands, country_ref, segment_ref)
    frames = {load: read_sale_csv(spark, path) for load, path in files.items()}
    if frames and not find_version(spark, root):
        first = next(iter(frames.values()))
        register_warehouse(spark, database, root, load_warehouse(spark, first.limit(0), *refs, root, load_ts, "empty"))
    out = spark.createDataFrame([], LOAD_TOTALS)
    for load, lines in frames.items():
        version = add_sales(spark, lines, *refs, root, load_ts)
        wh = published_tables(spark, root, version)
        held = read_version(spark, root, version, "FactSalesQuarantine").agg(F.count(F.lit(1)).alias("n_quarantined"))
        sums = {"view_sales": "TotalSales", "view_profit": "TotalProfit", "view_discounts": "TotalDiscounts"}
        view = kpis.financial_kpis(wh).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(a) for a, c in sums.items()])
        # each side is one row
        row = wh.fact_sales.agg(F.lit(load).alias("load"), F.count(F.lit(1)).alias("n_published")).crossJoin(held).crossJoin(view)
        out = out.union(row)
    return out


def write_database_files(spark: SparkSession, root: str, version: Version) -> str:
    """Write the tables as files for the database to load; returns their folder, all complete.

    ``load`` holds what the database accepts, ``refused`` the other rows,
    whole, with the columns that they are refused for.
    """

    def write_all(folder: str) -> None:
        for table, rows in audit.with_refusals(published_tables(spark, root, version)).items():
            write_database_rows(rows.where("size(refused_for) = 0").drop("refused_for"), f"{folder}/load/{table}")
            rows.where("size(refused_for) > 0").write.mode("errorifexists").parquet(f"{folder}/refused/{table}")

    return write_committed(spark, root, "database-files", f"{version.number}-{version.name}", write_all)


def refused_rows(spark: SparkSession, folder: str) -> DataFrame:
    """(table_name, row_name, column_name) for every column that a row of ``write_database_files`` is refused for."""
    parts = [
        spark.read.parquet(f"{folder}/refused/{table}").select(
            F.lit(table).alias("table_name"), F.col(name).cast("string").alias("row_name"), F.explode("refused_for").alias("column_name")
        )
        for table, name in ROW_NAMES.items()
    ]
    return reduce(DataFrame.union, parts)


def table_counts(spark: SparkSession, root: str, version: Version, names: tuple[str, ...] = PUBLISHED_TABLES) -> DataFrame:
    """(table_name, n_rows) of the tables as they stand in ``version``."""
    frames = [read_version(spark, root, version, n).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("n_rows")) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def reload_quarantined_sales(spark: SparkSession, root: str, version: Version) -> Version:
    """Fill missing measures of quarantined sales from their other values and publish the rows that are then complete.

    One new version holds the repaired rows as a further part of ``FactSales``
    and the rest as the quarantine, so a stop at any point leaves every sale
    in exactly one of them.  Without a row to repair, ``version`` is returned.
    """
    name = f"{version.name}-repaired"
    done = find_version(spark, root, name)
    if done:
        return done
    held = warehouse.repaired_sales(read_version(spark, root, version, "FactSalesQuarantine"))
    loaded = write_load(held.where("status = 'loaded'").select("filled.*"), root, "FactSales")
    if spark.read.parquet(f"{root}/FactSales/load={loaded}").isEmpty():
        return version
    kept = write_load(held.where("status = 'kept'").select("stored.*"), root, "FactSalesQuarantine")
    changed = {"FactSales": version.tables["FactSales"] | {name: loaded}, "FactSalesQuarantine": {WHOLE: kept}}
    return add_version(spark, root, name, version.tables | changed)


def reload_report(spark: SparkSession, root: str, before: Version, after: Version) -> DataFrame:
    """(sale_id, status, measures) of every sale that was in quarantine ``before``, as it stands ``after`` the repair."""
    measures = ["GrossSales", "Discounts", "NetSales", "COGS", "Profit"]

    def rows(df: DataFrame, status: str) -> DataFrame:
        return df.select("sale_id", F.lit(status).alias("status"), *[F.col(m).cast(warehouse.MEASURE_TYPE) for m in measures])

    out = rows(read_version(spark, root, after, "FactSalesQuarantine"), "kept")
    for part in after.tables["FactSales"].keys() - before.tables["FactSales"].keys():
        out = out.unionByName(rows(read_version(spark, root, after, "FactSales", part), "loaded"))
    return out


def loaded_before(cutoff: str) -> Column:
    """Whether a sale line was loaded before an instant given as UTC."""
    return F.col("loaded_at") < warehouse.ts_literal(cutoff)


def load_in_batches(
    spark: SparkSession,
    sales: DataFrame,
    bands: DataFrame,
    country_ref: DataFrame,
    segment_ref: DataFrame,
    root: str,
    t0: str,
    t1: str,
    cutoff: str = DEFAULT_BATCH_CUTOFF,
) -> str:
    """Load the fact in two batches split by ``loaded_at`` (cutoff in UTC); returns the fact folders.

    Batch one builds the dimensions from its own rows and keys its fact rows
    from 1.  Batch two extends the dimensions with new names only (existing
    keys kept) and keys its rows after batch one's largest SalesKey.  Each
    batch is committed separately under ``fact/batch=N``: rerunning a batch,
    also after a stop part way, finds its commit and adds nothing.
    """
    before = loaded_before(cutoff)
    first, second = sales.where(before), sales.where(~before)
    key = input_fingerprint(sales, bands, country_ref, segment_ref, parameters=f"{t0} {t1} {cutoff}")

    dims1 = warehouse.build_dimensions(first, bands, country_ref, segment_ref, t0)
    dims1 = written_dimensions(dims1, "batch1")
    batch1 = write_committed(
        spark, root, "fact_batch1", key, lambda p: warehouse.wh_fact_sales(first, dims1, t0).write.parquet(p)
    )
    top = spark.read.parquet(batch1).agg(F.coalesce(F.max("SalesKey"), F.lit(0)).alias("_top"))
    dims2 = warehouse.extend_dimensions(dims1, second, country_ref, segment_ref, t1)
    dims2 = written_dimensions(dims2, "batch2")

    def write_second(p: str) -> None:
        keyed = warehouse.wh_fact_sales(second.crossJoin(F.broadcast(top)), dims2, t1, start_key=F.col("_top"))
        keyed.write.parquet(p)

    batch2 = write_committed(spark, root, "fact_batch2", key, write_second)
    return f"{batch1},{batch2}"


def read_fact(spark: SparkSession, folders: str) -> DataFrame:
    """The fact across its committed batch folders."""
    return spark.read.parquet(*folders.split(","))


def upsert_products(
    spark: SparkSession, dim: DataFrame, changes: DataFrame, root: str, key: str, load_ts: str
) -> str:
    """Write the merged product dimension as a new committed snapshot; returns its folder."""
    return write_committed(
        spark, root, "DimProduct", key, lambda p: warehouse.product_upsert(dim, changes, load_ts).write.parquet(p)
    )
