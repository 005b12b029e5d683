"""Sales warehouse: five dimensions and the sales fact, built from sale lines.

Names are the natural keys and are compared exactly.  Dimension keys are
dense surrogate integers; the fact looks them up with equi-joins.  The
discount band is a range lookup, done as an equi-join on whole cents against
the bands expanded to every cent they cover (at most 200,000 rows for
decimal(5,2) bounds), so it never needs a non-equi join.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from finmart.operators.keys import assign_keys
from finmart.schemas import FACT_FOREIGN_KEYS, FACT_MEASURES, MEASURE_SOURCES

#: The type of a measure in the fact, and one that also holds values too large for it.
MEASURE_TYPE, WIDE_TYPE = "decimal(18,2)", "decimal(38,2)"


class Warehouse(NamedTuple):
    dim_date: DataFrame
    dim_product: DataFrame
    dim_segment: DataFrame
    dim_country: DataFrame
    dim_discount_band: DataFrame
    fact_sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "DimDate": self.dim_date,
            "DimProduct": self.dim_product,
            "DimSegment": self.dim_segment,
            "DimCountry": self.dim_country,
            "DimDiscountBand": self.dim_discount_band,
            "FactSales": self.fact_sales,
        }


def ts_literal(load_ts: str | Column) -> Column:
    """A load time given as ISO text (UTC unless it names an offset) or as a column.

    Built from epoch microseconds, so it is the same instant whatever the
    session time zone.
    """
    if isinstance(load_ts, Column):
        return load_ts
    moment = dt.datetime.fromisoformat(load_ts)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(moment.timestamp() * 1_000_000)))


def date_key(d: Column) -> Column:
    """yyyyMMdd as an int: 2024-02-29 -> 20240229."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar(dates: DataFrame) -> DataFrame:
    """Every day between the first and last date of the one-column frame ``dates``."""
    span = dates.agg(F.min(F.col(dates.columns[0])).alias("lo"), F.max(F.col(dates.columns[0])).alias("hi"))
    return span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("Date"))


def wh_dim_date(sales: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Calendar dimension from the first to the last present sale date, gaps included.

    DayOfWeek runs 1 = Sunday to 7 = Saturday; names are full English.
    """
    d = F.col("Date")
    return calendar(sales.select(date_col)).select(
        date_key(d).alias("DateKey"),
        d.alias("Date"),
        F.dayofmonth(d).alias("Day"),
        F.month(d).alias("MonthNumber"),
        F.date_format(d, "MMMM").alias("MonthName"),
        F.quarter(d).alias("Quarter"),
        F.year(d).alias("Year"),
        F.dayofweek(d).alias("DayOfWeek"),
        F.date_format(d, "EEEE").alias("DayOfWeekName"),
        F.dayofweek(d).isin(1, 7).alias("IsWeekend"),
    )


def wh_dim_product(sales: DataFrame, load_ts: str | Column) -> DataFrame:
    """One row per present product name; category = largest present one."""
    ts = ts_literal(load_ts)
    names = sales.where(F.col("product_name").isNotNull()).groupBy("product_name").agg(
        F.max("product_category").alias("ProductCategory")
    )
    keyed = assign_keys(names, "ProductKey", ["product_name"])
    return keyed.select(
        "ProductKey",
        F.col("product_name").alias("ProductName"),
        "ProductCategory",
        ts.alias("CreatedDate"),
        ts.alias("ModifiedDate"),
    )


def wh_dim_segment(sales: DataFrame, segment_ref: DataFrame, load_ts: str | Column) -> DataFrame:
    """One row per present segment name of the sales, described from ``segment_ref``."""
    names = sales.where(F.col("segment_name").isNotNull()).select("segment_name").distinct()
    described = names.join(segment_ref.select("segment_name", "segment_description"), "segment_name", "left")
    keyed = assign_keys(described, "SegmentKey", ["segment_name"])
    return keyed.select(
        "SegmentKey",
        F.col("segment_name").alias("SegmentName"),
        F.col("segment_description").alias("SegmentDescription"),
        ts_literal(load_ts).alias("CreatedDate"),
    )


def wh_dim_country(sales: DataFrame, country_ref: DataFrame) -> DataFrame:
    """One row per present country name of the sales, with code and region."""
    names = sales.where(F.col("country_name").isNotNull()).select("country_name").distinct()
    described = names.join(country_ref.select("country_name", "country_code", "region"), "country_name", "left")
    keyed = assign_keys(described, "CountryKey", ["country_name"])
    return keyed.select(
        "CountryKey",
        F.col("country_name").alias("CountryName"),
        F.col("country_code").alias("CountryCode"),
        F.col("region").alias("Region"),
    )


def column_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Supply columns that are absent; a present NULL stays NULL."""
    return df.withColumns({c: v for c, v in defaults.items() if c not in df.columns})


def wh_dim_discount_band(bands: DataFrame) -> DataFrame:
    """Band definitions as the band dimension; absent bounds default to 0.00."""
    zero = F.lit(0).cast("decimal(5,2)")
    b = column_defaults(bands, {"min_discount": zero, "max_discount": zero})
    return b.select(
        F.col("band_id").cast("int").alias("DiscountBandKey"),
        F.col("band_name").alias("BandName"),
        F.col("min_discount").cast("decimal(5,2)").alias("MinDiscount"),
        F.col("max_discount").cast("decimal(5,2)").alias("MaxDiscount"),
    )


def band_cents(dim_band: DataFrame) -> DataFrame:
    """Every whole cent of percent each band covers: (cents, DiscountBandKey).

    Bounded by the decimal(5,2) domain; where bands overlap the lowest key wins.
    """
    cents = F.explode(
        F.sequence((F.col("MinDiscount") * 100).cast("int"), (F.col("MaxDiscount") * 100).cast("int"))
    ).alias("cents")
    grid = dim_band.where(F.col("MinDiscount") <= F.col("MaxDiscount")).select("DiscountBandKey", cents)
    return grid.groupBy("cents").agg(F.min("DiscountBandKey").alias("DiscountBandKey"))


def lookup_keys(sales: DataFrame, dims: Warehouse) -> DataFrame:
    """Sale lines with their five dimension keys; a failed lookup leaves NULL."""
    date_keys = dims.dim_date.select(F.col("Date").alias("_d"), "DateKey")
    product_keys = dims.dim_product.select(F.col("ProductName").alias("product_name"), "ProductKey")
    segment_keys = dims.dim_segment.select(F.col("SegmentName").alias("segment_name"), "SegmentKey")
    country_keys = dims.dim_country.select(F.col("CountryName").alias("country_name"), "CountryKey")
    out = (
        sales.withColumn("_d", F.col("sale_date"))
        .join(date_keys, "_d", "left")
        .join(product_keys, "product_name", "left")
        .join(segment_keys, "segment_name", "left")
        .join(country_keys, "country_name", "left")
        .withColumn("cents", (F.col("discount_pct") * 100).cast("int"))
        .join(band_cents(dims.dim_discount_band), "cents", "left")
    )
    return out.drop("_d", "cents")


def _measure(sales: DataFrame, name: str) -> Column:
    kind = sales.schema[name].dataType
    fits = isinstance(kind, DecimalType) and kind.precision - kind.scale <= 16
    return F.col(name).try_cast(MEASURE_TYPE if fits else WIDE_TYPE)


def wh_fact_sales(
    sales: DataFrame, dims: Warehouse, load_ts: str | Column, start_key: Column | int = 0, with_key: bool = True
) -> DataFrame:
    """One fact row per sale line: keys looked up, stored measures unchanged.

    SalesKey is distinct and above ``start_key``, but follows the order in
    which tasks read the rows: write the fact once and read it from there.
    Readers that never use SalesKey pass ``with_key=False``.  Sale lines without
    a column of discounts have none given (0.00).  Measures of a wider type keep it,
    so that the audits can report values too large for the table.
    """
    keyed = lookup_keys(column_defaults(sales, {"discounts": F.lit(0).cast(MEASURE_TYPE)}), dims)
    if with_key:
        start = start_key if isinstance(start_key, Column) else F.lit(start_key)
        keyed = keyed.withColumn("SalesKey", (start + F.monotonically_increasing_id() + 1).cast("long"))
    return keyed.select(
        *(["SalesKey"] if with_key else []),
        "sale_id",
        "DateKey",
        F.col("ProductKey").cast("int").alias("ProductKey"),
        F.col("SegmentKey").cast("int").alias("SegmentKey"),
        F.col("CountryKey").cast("int").alias("CountryKey"),
        F.col("DiscountBandKey").cast("int").alias("DiscountBandKey"),
        *[_measure(keyed, src).alias(dst) for src, dst in MEASURE_SOURCES.items()],
        ts_literal(load_ts).alias("RecordCreated"),
    )


def name_lines(sales: DataFrame) -> DataFrame:
    """Names that occur together in ``sales``, at their first and last date: dimensions come out as from all lines."""
    names = ["product_name", "product_category", "segment_name", "country_name"]
    spans = sales.groupBy(*names).agg(F.min("sale_date").alias("_first"), F.max("sale_date").alias("_last"))
    return spans.select(*names, F.explode(F.array("_first", "_last")).alias("sale_date"))


def build_dimensions(
    sales: DataFrame, bands: DataFrame, country_ref: DataFrame, segment_ref: DataFrame, load_ts: str | Column
) -> Warehouse:
    """The five dimensions (the fact slot is left empty)."""
    return Warehouse(
        wh_dim_date(sales),
        wh_dim_product(sales, load_ts),
        wh_dim_segment(sales, segment_ref, load_ts),
        wh_dim_country(sales, country_ref),
        wh_dim_discount_band(bands),
        None,
    )


def _fits(measure: str) -> Column:
    """The measure as the table holds it, missing if it is too large."""
    return F.col(measure).try_cast(MEASURE_TYPE)


def loadable(fact: DataFrame) -> Column:
    """True for fact rows with every key present and every measure present and in range."""
    ok = F.lit(True)
    for c in (*map(F.col, FACT_FOREIGN_KEYS), *map(_fits, FACT_MEASURES)):
        ok = ok & c.isNotNull()
    return ok


def published_fact(fact: DataFrame) -> DataFrame:
    """Fact rows the warehouse publishes: every key and measure present."""
    return fact.where(loadable(fact)).withColumns({m: _fits(m) for m in FACT_MEASURES})


def quarantined_fact(fact: DataFrame) -> DataFrame:
    """Fact rows held back: some key or measure missing or out of range."""
    return fact.where(~loadable(fact))


def repaired_sales(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows as ``stored`` and ``filled``, with ``status``: 'loaded' if the filled row can be published, else 'kept'.

    Only missing measures are filled, each from the ones before it and those
    present: gross sales and cost from units and prices, then net sales, discounts
    and profit from each other.
    """
    rules = {
        "GrossSales": "round(try_multiply(UnitsSold, SalePrice), 2)",
        "COGS": "round(try_multiply(UnitsSold, ManufacturingPrice), 2)",
        "NetSales": "CASE WHEN Discounts IS NULL THEN try_add(Profit, COGS) ELSE try_subtract(GrossSales, Discounts) END",
        "Discounts": "try_subtract(GrossSales, NetSales)",
        "Profit": "try_subtract(NetSales, COGS)",
    }
    rows = quarantine.select(F.struct("*").alias("stored"), "*")
    for measure, rule in rules.items():
        # wide enough for any value, so that the range decides at the end
        rows = rows.withColumn(measure, F.expr(f"coalesce(CAST({measure} AS {WIDE_TYPE}), try_cast({rule} AS {WIDE_TYPE}))"))
    filled = F.struct(*[_fits(c).alias(c) if c in FACT_MEASURES else F.col(c) for c in quarantine.columns])
    return rows.select("stored", filled.alias("filled"), F.when(loadable(rows), "loaded").otherwise("kept").alias("status"))


def _curve_position(fact: DataFrame, bits: int = 10) -> Column | None:
    """Place of a row on a Z-order curve through date, product, segment and country.

    Each key is scaled to ``bits`` bits, whose digits alternate, so rows near on
    the curve are near in every key.  None without rows.
    """
    day = F.expr("unix_date(make_date(CAST(DateKey div 10000 AS INT), CAST(DateKey div 100 % 100 AS INT), DateKey % 100))")
    keys = {"d": day, "p": F.col("ProductKey"), "s": F.col("SegmentKey"), "c": F.col("CountryKey")}
    ends = fact.agg(*[f(k).alias(f"{f.__name__}_{n}") for n, k in keys.items() for f in (F.min, F.max)]).first()
    if ends.min_d is None:
        return None
    place = F.lit(0).cast("long")
    for at, (n, key) in enumerate(keys.items()):
        low, high = ends[f"min_{n}"], ends[f"max_{n}"]
        scaled = F.floor((key - low) * 2**bits / (high - low + 1)).cast("long")
        for bit in range(bits):
            digit = F.shiftright(scaled, bit).bitwiseAND(1)
            place = place.bitwiseOR(F.shiftleft(digit, bit * len(keys) + len(keys) - 1 - at))
    return place


def fact_layout(fact: DataFrame, partitions: int | None = None) -> DataFrame:
    """Fact laid out for lookups by date and product as well as by segment and country.

    Files and row groups follow a curve through all four keys, so their
    minimum and maximum let readers skip most of them for either lookup,
    in place of the two secondary indexes of a row store.  SalesKey splits a busy place.
    """
    place = _curve_position(fact)
    if place is None:
        return fact
    order = ["_place", "SalesKey"]
    placed = fact.withColumn("_place", place)
    ranged = placed.repartitionByRange(partitions, *order) if partitions else placed.repartitionByRange(*order)
    return ranged.sortWithinPartitions(*order).drop("_place")


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per exact product name, the change with the latest changed_at (ties: highest change_id).

    Repeated rows are identical, so they cannot change the winner.
    """
    return changes.groupBy("product_name").agg(
        F.max_by(F.col("product_category"), F.struct("changed_at", "change_id")).alias("new_category"),
        F.max(F.struct("changed_at", "change_id")).alias("_at"),
    )


def product_upsert(dim: DataFrame, changes: DataFrame, load_ts: str | Column) -> DataFrame:
    """Merge category changes into the product dimension.

    Existing names keep ProductKey and CreatedDate; ModifiedDate advances only
    when the category really changes (NULL differs from a value).  New names
    get fresh keys after the current maximum.  Applying the same changes twice
    changes nothing.
    """
    ts = ts_literal(load_ts)
    latest = latest_changes(changes).select(
        F.col("product_name").alias("ProductName"), "new_category", F.lit(True).alias("_has_change")
    )
    merged = dim.join(latest, "ProductName", "full_outer")
    has_change = F.coalesce(F.col("_has_change"), F.lit(False))
    differs = ~F.col("ProductCategory").eqNullSafe(F.col("new_category"))
    existing = merged.where(F.col("ProductKey").isNotNull()).select(
        "ProductKey",
        "ProductName",
        F.when(has_change, F.col("new_category")).otherwise(F.col("ProductCategory")).alias("ProductCategory"),
        "CreatedDate",
        F.when(has_change & differs, ts).otherwise(F.col("ModifiedDate")).alias("ModifiedDate"),
    )
    new = merged.where(F.col("ProductKey").isNull()).select("ProductName", F.col("new_category").alias("ProductCategory"))
    top = dim.agg(F.coalesce(F.max("ProductKey"), F.lit(0)).alias("_top"))
    new = assign_keys(new.crossJoin(F.broadcast(top)), "ProductKey", ["ProductName"], start=F.col("_top"))
    new = new.select("ProductKey", "ProductName", "ProductCategory", ts.alias("CreatedDate"), ts.alias("ModifiedDate"))
    return existing.unionByName(new)


def extend_dimension(dim: DataFrame, candidates: DataFrame, key: str, name: str, extra: dict[str, Column]) -> DataFrame:
    """Append names of ``candidates`` (column ``name``) missing from ``dim``, with keys after its maximum.

    Existing rows are returned unchanged.  ``extra`` gives the new rows' other
    columns as expressions over ``candidates``.
    """
    fresh = candidates.join(dim.select(name), name, "left_anti")
    top = dim.agg(F.coalesce(F.max(key), F.lit(0)).alias("_top"))
    fresh = assign_keys(fresh.crossJoin(F.broadcast(top)), key, [name], start=F.col("_top"))
    fresh = fresh.select(*[F.col(key), F.col(name), *[v.alias(c) for c, v in extra.items()]])
    return dim.unionByName(fresh.select(*dim.columns))


def extend_dimensions(
    dims: Warehouse,
    sales: DataFrame,
    country_ref: DataFrame,
    segment_ref: DataFrame,
    load_ts: str | Column,
) -> Warehouse:
    """Dimensions extended with the new names of a later batch; old keys kept."""
    ts = ts_literal(load_ts)
    products = (
        sales.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.max("product_category").alias("cat"))
        .withColumnRenamed("product_name", "ProductName")
    )
    segments = (
        sales.where(F.col("segment_name").isNotNull())
        .select(F.col("segment_name").alias("SegmentName"))
        .distinct()
        .join(segment_ref.withColumnRenamed("segment_name", "SegmentName"), "SegmentName", "left")
    )
    countries = (
        sales.where(F.col("country_name").isNotNull())
        .select(F.col("country_name").alias("CountryName"))
        .distinct()
        .join(country_ref.withColumnRenamed("country_name", "CountryName"), "CountryName", "left")
    )
    all_dates = dims.dim_date.select(F.col("Date").alias("sale_date")).unionByName(sales.select("sale_date"))
    return dims._replace(
        dim_date=wh_dim_date(all_dates),
        dim_product=extend_dimension(
            dims.dim_product,
            products,
            "ProductKey",
            "ProductName",
            {"ProductCategory": F.col("cat"), "CreatedDate": ts, "ModifiedDate": ts},
        ),
        dim_segment=extend_dimension(
            dims.dim_segment,
            segments,
            "SegmentKey",
            "SegmentName",
            {"SegmentDescription": F.col("segment_description"), "CreatedDate": ts},
        ),
        dim_country=extend_dimension(
            dims.dim_country,
            countries,
            "CountryKey",
            "CountryName",
            {"CountryCode": F.col("country_code"), "Region": F.col("region")},
        ),
    )


def raise_categories(dim_product: DataFrame, sales: DataFrame, load_ts: str | Column) -> DataFrame:
    """Products in their largest category, that of ``sales`` included, as in a dimension built from all sales."""
    sold = sales.groupBy(F.col("product_name").alias("ProductName")).agg(F.max("product_category").alias("_sold"))
    category = F.greatest("ProductCategory", "_sold")
    changed = ~category.eqNullSafe(F.col("ProductCategory"))
    raised = dim_product.join(sold, "ProductName", "left").withColumns(
        {"ProductCategory": category, "ModifiedDate": F.when(changed, ts_literal(load_ts)).otherwise(F.col("ModifiedDate"))}
    )
    return raised.select(*dim_product.columns)


def product_category_history(changes: DataFrame) -> DataFrame:
    """Versions of each product's category with validity intervals (type-2 history).

    Repeated rows count once; of changes at one instant the highest change_id
    counts; consecutive equal categories (NULL equals NULL) merge.
    """
    per_instant = changes.groupBy("product_name", "changed_at").agg(
        F.max_by("product_category", "change_id").alias("product_category")
    )
    w = Window.partitionBy("product_name").orderBy("changed_at")
    starts = per_instant.withColumn("_prev", F.lag("product_category").over(w)).withColumn(
        "_first", F.row_number().over(w) == 1
    )
    versions = starts.where(F.col("_first") | ~F.col("_prev").eqNullSafe(F.col("product_category")))
    return versions.select(
        "product_name",
        "product_category",
        F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())
