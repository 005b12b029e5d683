"""The KPI view over the published sales warehouse, and reports built on it.

The view joins the fact to four dimensions by key and groups by names.  The
dimensions are small (bounded by distinct names and days), so adaptive
execution turns the joins into broadcast hash joins and the aggregation runs
partially on the map side; only per-group partial sums are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.safe import ratio_or_zero
from finmart.functions.sql import ident
from finmart.operators.warehouse import Warehouse, latest_changes, product_category_history, published_fact

VIEW_KEYS = ("Year", "MonthName", "SegmentName", "CountryName", "ProductName")
# Customer segments that get their own column in the monthly pivot, and the column names.
PIVOT_SEGMENTS = {
    "Retail Banking": "retail_banking",
    "Private Clients": "private_clients",
    "Small Business": "small_business",
    "Corporate": "corporate",
    "Public Sector": "public_sector",
}


def kpi_star_join(wh: Warehouse) -> DataFrame:
    """Published fact inner-joined to date, segment, country and product (not the band)."""
    return (
        published_fact(wh.fact_sales)
        .join(wh.dim_date, "DateKey")
        .join(wh.dim_segment.select("SegmentKey", "SegmentName"), "SegmentKey")
        .join(wh.dim_country.select("CountryKey", "CountryName"), "CountryKey")
        .join(wh.dim_product.select("ProductKey", "ProductName"), "ProductKey")
    )


def kpi_totals() -> list[Column]:
    """Aggregates: the four sums and the two divisors of the view's ratios."""
    return [
        F.sum("NetSales").alias("TotalSales"),
        F.sum("Profit").alias("TotalProfit"),
        F.sum("COGS").alias("TotalCOGS"),
        F.sum("Discounts").alias("TotalDiscounts"),
        F.sum("GrossSales").alias("_gross"),
    ]


def kpi_ratios(df: DataFrame) -> DataFrame:
    """ProfitMargin, DiscountPercentage, LossRatio in double; 0 on a zero divisor."""
    return df.withColumns(
        {
            "ProfitMargin": ratio_or_zero(F.col("TotalProfit"), F.col("TotalSales")),
            "DiscountPercentage": ratio_or_zero(F.col("TotalDiscounts"), F.col("_gross")),
            "LossRatio": ratio_or_zero(F.col("TotalCOGS"), F.col("TotalSales")),
        }
    ).drop("_gross")


def financial_kpis(wh: Warehouse) -> DataFrame:
    """The KPI view: per year, month name, segment, country and product."""
    return kpi_ratios(kpi_star_join(wh).groupBy(*VIEW_KEYS).agg(*kpi_totals()))


def financial_kpis_sql(database: str) -> str:
    """The KPI view as SQL over the tables published in a database, for a view that follows them."""
    fact, date, segment, country, product = (
        f"{ident(database)}.{t}" for t in ("FactSales", "DimDate", "DimSegment", "DimCountry", "DimProduct")
    )
    keys = ", ".join(VIEW_KEYS)
    share = "coalesce(try_divide(CAST({} AS DOUBLE), CAST({} AS DOUBLE)), 0) AS {}"
    return f"""
        SELECT {keys}, TotalSales, TotalProfit, TotalCOGS, TotalDiscounts,
               {share.format("TotalProfit", "TotalSales", "ProfitMargin")},
               {share.format("TotalDiscounts", "gross", "DiscountPercentage")},
               {share.format("TotalCOGS", "TotalSales", "LossRatio")}
        FROM (SELECT {keys}, sum(NetSales) AS TotalSales, sum(Profit) AS TotalProfit, sum(COGS) AS TotalCOGS,
                     sum(Discounts) AS TotalDiscounts, sum(GrossSales) AS gross
              FROM {fact} JOIN {date} USING (DateKey) JOIN {segment} USING (SegmentKey)
                   JOIN {country} USING (CountryKey) JOIN {product} USING (ProductKey)
              GROUP BY {keys})"""


def kpi_restatements(before: DataFrame, after: DataFrame, closed_before: str) -> DataFrame:
    """KPI groups of months before ``closed_before`` ('yyyy-MM') that two states of the KPI view show differently.

    A group that only one of them has is missing in the other; groups that only the earlier state has aren't listed.
    """
    old = before.select(*VIEW_KEYS, F.col("TotalSales").alias("sales_before"), F.col("TotalProfit").alias("profit_before"))
    month = F.date_format(F.to_date(F.concat_ws(" ", "Year", "MonthName"), "yyyy MMMM"), "yyyy-MM")
    same = F.col("TotalSales").eqNullSafe(F.col("sales_before")) & F.col("TotalProfit").eqNullSafe(F.col("profit_before"))
    return after.where(month < closed_before).join(old, list(VIEW_KEYS), "left").where(~same).select(
        *VIEW_KEYS, "sales_before", F.col("TotalSales").alias("sales_after"), "profit_before", F.col("TotalProfit").alias("profit_after")
    )


def profit_bridge(wh: Warehouse) -> DataFrame:
    """What changed each product's profit against the year before: volume, price, discounts or unit costs.

    The amounts of a unit are those of the whole year.  A product without
    units in one of the years has its whole change in the volume.  Years whose year
    before has no sales at all are left out.
    """
    sums = {"u": "UnitsSold", "p": "Profit", "g": "GrossSales", "d": "Discounts", "c": "COGS"}
    facts = published_fact(wh.fact_sales).join(wh.dim_date.select("DateKey", "Year"), "DateKey")
    yearly = facts.join(wh.dim_product.select("ProductKey", "ProductName"), "ProductKey").groupBy("Year", "ProductName")
    yearly = yearly.agg(*[F.sum(c).alias(a) for a, c in sums.items()])
    # every year's totals count for that year and as the year before of the next one
    sides = yearly.select("ProductName", F.explode(F.array(F.struct("Year", F.lit(1).alias("side")), F.struct((F.col("Year") + 1).alias("Year"), F.lit(0).alias("side")))).alias("at"), *sums)
    one = [F.coalesce(F.sum(F.when(F.col("at.side") == k, F.col(a))), F.lit(0)).alias(f"{a}{k}") for a in sums for k in (0, 1)]
    bridge = sides.groupBy(F.col("at.Year").alias("Year"), "ProductName").agg(*one)
    years = yearly.select("Year").distinct()
    both = years.join(years.select((F.col("Year") + 1).alias("Year")), "Year")
    unit = {f"{a}{k}": f"CAST({a}{k} AS DOUBLE) / CAST(u{k} AS DOUBLE)" for a in "gdc" for k in (0, 1)}
    effects = {
        "volume_effect": f"CAST(u1 - u0 AS DOUBLE) * ({unit['g0']} - {unit['d0']} - {unit['c0']})",
        "price_effect": f"CAST(u1 AS DOUBLE) * ({unit['g1']} - {unit['g0']})",
        "discount_effect": f"CAST(u1 AS DOUBLE) * ({unit['d0']} - {unit['d1']})",
        "cost_effect": f"CAST(u1 AS DOUBLE) * ({unit['c0']} - {unit['c1']})",
    }
    no_units = {"volume_effect": "CAST(p1 - p0 AS DOUBLE)"}
    columns = [f"round(CASE WHEN u0 = 0 OR u1 = 0 THEN {no_units.get(n, '0D')} ELSE {e} END) AS {n}" for n, e in effects.items()]
    return bridge.join(both, "Year").selectExpr(
        "Year", "ProductName", "CAST(p0 AS DECIMAL(28,2)) AS profit_before", "CAST(p1 AS DECIMAL(28,2)) AS profit_after", *columns
    )


def financial_kpis_collated(wh: Warehouse, collation: str = "UNICODE_CI_AI") -> DataFrame:
    """The KPI view with names merged when equal ignoring case and accents.

    Grouping is on the collated names; the shown spelling is the smallest
    original spelling of the group.
    """
    names = ("SegmentName", "CountryName", "ProductName")
    joined = kpi_star_join(wh).withColumns({f"_k_{n}": F.collate(F.col(n), collation) for n in names})
    grouped = joined.groupBy("Year", "MonthName", *[f"_k_{n}" for n in names]).agg(
        *[F.min(n).alias(n) for n in names], *kpi_totals()
    )
    return kpi_ratios(grouped).select(*VIEW_KEYS, "TotalSales", "TotalProfit", "TotalCOGS", "TotalDiscounts",
                                      "ProfitMargin", "DiscountPercentage", "LossRatio")


def kpi_reconciliation(sales: DataFrame, wh: Warehouse, view: DataFrame) -> DataFrame:
    """One row comparing all sale lines, the published fact and the view."""
    all_rows = sales.agg(
        F.count(F.lit(1)).alias("n_sale_rows"),
        F.sum(F.col("net_sales").cast("decimal(18,2)")).cast("decimal(28,2)").alias("net_sales_all"),
        F.sum(F.col("profit").cast("decimal(18,2)")).cast("decimal(28,2)").alias("profit_all"),
    )
    published = published_fact(wh.fact_sales).agg(F.count(F.lit(1)).alias("n_published_rows"))
    in_view = view.agg(
        F.sum("TotalSales").cast("decimal(28,2)").alias("net_sales_view"),
        F.sum("TotalProfit").cast("decimal(28,2)").alias("profit_view"),
    )
    return all_rows.crossJoin(published).crossJoin(in_view).select(
        "n_sale_rows", "n_published_rows", "net_sales_all", "net_sales_view", "profit_all", "profit_view"
    )


def kpi_by_discount_band(wh: Warehouse) -> DataFrame:
    """Per discount band: rows, gross sales, discounts, net sales, effective rate."""
    joined = published_fact(wh.fact_sales).join(wh.dim_discount_band.select("DiscountBandKey", "BandName"), "DiscountBandKey")
    return joined.groupBy("BandName").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("GrossSales").alias("total_gross_sales"),
        F.sum("Discounts").alias("total_discounts"),
        F.sum("NetSales").alias("total_sales"),
    ).withColumn("discount_percentage", ratio_or_zero(F.col("total_discounts"), F.col("total_gross_sales")))


def kpi_yearly_rollup(wh: Warehouse) -> DataFrame:
    """Sales and profit by (year, segment), by year and in total (a ROLLUP)."""
    joined = (
        published_fact(wh.fact_sales)
        .join(wh.dim_date.select("DateKey", "Year"), "DateKey")
        .join(wh.dim_segment.select("SegmentKey", "SegmentName"), "SegmentKey")
    )
    rolled = joined.rollup("Year", "SegmentName").agg(
        F.sum("NetSales").alias("total_sales"),
        F.sum("Profit").alias("total_profit"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "year_segment").when(F.col("_gid") == 1, "year").otherwise("total")
    return rolled.select(
        level.alias("level"),
        "Year",
        "SegmentName",
        "total_sales",
        "total_profit",
        ratio_or_zero(F.col("total_profit"), F.col("total_sales")).alias("profit_margin"),
    )


def segment_month_net_sales_pivot(wh: Warehouse, segments: dict[str, str] = PIVOT_SEGMENTS) -> DataFrame:
    """Monthly net sales, one column per known segment plus one for all others."""
    joined = (
        published_fact(wh.fact_sales)
        .join(wh.dim_date.select("DateKey", "Date"), "DateKey")
        .join(wh.dim_segment.select("SegmentKey", "SegmentName"), "SegmentKey")
    )
    zero = F.lit(0).cast("decimal(28,2)")
    seg = F.col("SegmentName")
    cells = [
        F.coalesce(F.sum(F.when(seg == name, F.col("NetSales"))), zero).alias(col) for name, col in segments.items()
    ]
    other = F.coalesce(F.sum(F.when(~seg.isin(*segments), F.col("NetSales"))), zero).alias("other_segments")
    return joined.groupBy(F.date_format("Date", "yyyy-MM").alias("month")).agg(*cells, other)


def product_sales_mom_growth(wh: Warehouse) -> DataFrame:
    """Each product's monthly net sales against the calendar month before.

    A month after a gap has no previous month (NULL), not an older one.
    """
    joined = (
        published_fact(wh.fact_sales)
        .join(wh.dim_date.select("DateKey", "Date"), "DateKey")
        .join(wh.dim_product.select("ProductKey", "ProductName"), "ProductKey")
    )
    monthly = joined.groupBy("ProductName", F.trunc("Date", "month").alias("_m")).agg(
        F.sum("NetSales").alias("net_sales")
    )
    months = Window.partitionBy("ProductName").orderBy("_m")
    adjacent = F.lag("_m").over(months) == F.add_months("_m", -1)
    out = monthly.withColumn("prev_net_sales", F.when(adjacent, F.lag("net_sales").over(months)))
    growth = F.when(
        F.col("prev_net_sales") != 0,
        (F.col("net_sales").cast("double") - F.col("prev_net_sales").cast("double")) / F.col("prev_net_sales").cast("double"),
    )
    return out.select(
        "ProductName", F.date_format("_m", "yyyy-MM").alias("month"), "net_sales", "prev_net_sales", growth.alias("growth")
    )


def ytd_profit_by_country(wh: Warehouse) -> DataFrame:
    """Monthly and year-to-date profit per country (window over at most 12 months)."""
    joined = (
        published_fact(wh.fact_sales)
        .join(wh.dim_date.select("DateKey", "Year", "MonthNumber"), "DateKey")
        .join(wh.dim_country.select("CountryKey", "CountryName"), "CountryKey")
    )
    monthly = joined.groupBy("CountryName", "Year", "MonthNumber").agg(F.sum("Profit").alias("profit"))
    w = Window.partitionBy("CountryName", "Year").orderBy("MonthNumber").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("ytd_profit", F.sum("profit").over(w))


def top_products_by_country(wh: Warehouse, k: int = 3) -> DataFrame:
    """Per country the products of sales rank <= k (ties kept)."""
    joined = (
        published_fact(wh.fact_sales)
        .join(wh.dim_country.select("CountryKey", "CountryName"), "CountryKey")
        .join(wh.dim_product.select("ProductKey", "ProductName"), "ProductKey")
    )
    totals = joined.groupBy("CountryName", "ProductName").agg(F.sum("NetSales").alias("total_sales"))
    w = Window.partitionBy("CountryName").orderBy(F.col("total_sales").desc())
    return totals.withColumn("sales_rank", F.rank().over(w).cast("int")).where(F.col("sales_rank") <= k)


def country_sales_share(wh: Warehouse) -> DataFrame:
    """Each country's share of its year's net sales."""
    joined = (
        published_fact(wh.fact_sales)
        .join(wh.dim_date.select("DateKey", "Year"), "DateKey")
        .join(wh.dim_country.select("CountryKey", "CountryName"), "CountryKey")
    )
    totals = joined.groupBy("Year", "CountryName").agg(F.sum("NetSales").alias("total_sales"))
    year_total = F.sum("total_sales").over(Window.partitionBy("Year"))
    return totals.withColumn("share", ratio_or_zero(F.col("total_sales"), year_total))


def kpi_by_country_region(wh: Warehouse) -> DataFrame:
    """The monthly KPIs of each region; countries without one form a group of their own."""
    regions = wh.dim_country.select("CountryKey", "Region")
    joined = published_fact(wh.fact_sales).join(wh.dim_date, "DateKey").join(regions, "CountryKey")
    return kpi_ratios(joined.groupBy("Year", "MonthName", "Region").agg(*kpi_totals()))


def category_sales_as_classified(wh: Warehouse, changes: DataFrame) -> DataFrame:
    """Monthly net sales and profit per product category, by the category on the day of sale and by today's.

    A product's category on a day is the one its changes gave it by midnight
    (UTC); before its first change, or without any, it is that of the product
    dimension.  Sales are summed per day and product first, so only those sums
    meet the changes.
    """
    daily = published_fact(wh.fact_sales).groupBy("DateKey", "ProductKey").agg(F.sum("NetSales").alias("sales"), F.sum("Profit").alias("profit"))
    sold = daily.join(wh.dim_date.select("DateKey", "Date"), "DateKey").join(
        wh.dim_product.select("ProductKey", "ProductName", "ProductCategory"), "ProductKey"
    )
    versions = product_category_history(changes).select(F.col("product_name").alias("name"), F.struct("product_category").alias("then"), "valid_from", "valid_to")
    latest = latest_changes(changes).select(F.col("product_name").alias("latest_name"), F.struct("new_category").alias("now"))
    midnight = F.timestamp_seconds(F.unix_date("Date") * F.lit(86_400))
    valid = (F.col("valid_from") <= midnight) & (F.col("valid_to").isNull() | (midnight < F.col("valid_to")))
    classed = sold.join(versions, (F.col("ProductName") == F.col("name")) & valid, "left").join(latest, F.col("ProductName") == F.col("latest_name"), "left")
    # a struct tells a change to no category from no change
    both = classed.withColumn("none", F.lit(0).cast("decimal(28,2)")).selectExpr(
        "date_format(Date, 'yyyy-MM') AS month_year",
        "stack(2, IF(then IS NULL, ProductCategory, then.product_category), sales, none, profit, none,"
        " IF(now IS NULL, ProductCategory, now.new_category), none, sales, none, profit)"
        " AS (ProductCategory, sales_then, sales_now, profit_then, profit_now)",
    )
    sums = [F.sum(c).cast("decimal(28,2)").alias(c) for c in ("sales_then", "sales_now", "profit_then", "profit_now")]
    return both.groupBy("month_year", "ProductCategory").agg(*sums)
