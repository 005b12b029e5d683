"""Independent SQL statements of the sales reports, for checking them with DuckDB.

Each constant computes one report straight from the input tables
(``sale_records``, ``discount_bands``, ``country_ref``, ``segment_ref``,
``product_changes``), without the warehouse's surrogate keys: a published
fact row is a sale line with a date, all three names, a discount inside a
band and all eight measures.
"""

PUBLISHED_SALES = """
WITH pub AS (
  SELECT s.*
  FROM sale_records s
  WHERE s.sale_date IS NOT NULL AND s.product_name IS NOT NULL AND s.segment_name IS NOT NULL
    AND s.country_name IS NOT NULL
    AND EXISTS (SELECT 1 FROM discount_bands b WHERE s.discount_pct BETWEEN b.min_discount AND b.max_discount)
    AND s.units_sold IS NOT NULL AND s.manufacturing_price IS NOT NULL AND s.sale_price IS NOT NULL
    AND s.gross_sales IS NOT NULL AND s.discounts IS NOT NULL AND s.net_sales IS NOT NULL
    AND s.cogs IS NOT NULL AND s.profit IS NOT NULL
)
"""

FINANCIAL_KPIS_SQL = PUBLISHED_SALES + """
SELECT CAST(year(sale_date) AS INTEGER) AS "Year", monthname(sale_date) AS "MonthName",
       segment_name AS "SegmentName", country_name AS "CountryName", product_name AS "ProductName",
       CAST(SUM(net_sales) AS DECIMAL(28,2)) AS "TotalSales",
       CAST(SUM(profit) AS DECIMAL(28,2)) AS "TotalProfit",
       CAST(SUM(cogs) AS DECIMAL(28,2)) AS "TotalCOGS",
       CAST(SUM(discounts) AS DECIMAL(28,2)) AS "TotalDiscounts",
       CASE WHEN SUM(net_sales) = 0 THEN 0.0 ELSE CAST(SUM(profit) AS DOUBLE) / CAST(SUM(net_sales) AS DOUBLE) END AS "ProfitMargin",
       CASE WHEN SUM(gross_sales) = 0 THEN 0.0 ELSE CAST(SUM(discounts) AS DOUBLE) / CAST(SUM(gross_sales) AS DOUBLE) END AS "DiscountPercentage",
       CASE WHEN SUM(net_sales) = 0 THEN 0.0 ELSE CAST(SUM(cogs) AS DOUBLE) / CAST(SUM(net_sales) AS DOUBLE) END AS "LossRatio"
FROM pub
GROUP BY ALL
"""

KPI_BY_DISCOUNT_BAND_SQL = PUBLISHED_SALES + """
SELECT b.band_name AS "BandName", COUNT(*) AS n_rows,
       CAST(SUM(gross_sales) AS DECIMAL(28,2)) AS total_gross_sales,
       CAST(SUM(discounts) AS DECIMAL(28,2)) AS total_discounts,
       CAST(SUM(net_sales) AS DECIMAL(28,2)) AS total_sales,
       CASE WHEN SUM(gross_sales) = 0 THEN 0.0 ELSE CAST(SUM(discounts) AS DOUBLE) / CAST(SUM(gross_sales) AS DOUBLE) END AS discount_percentage
FROM pub JOIN (
  SELECT *, row_number() OVER (PARTITION BY 1 ORDER BY band_id) AS _o FROM discount_bands
) b ON pub.discount_pct BETWEEN b.min_discount AND b.max_discount
WHERE NOT EXISTS (
  SELECT 1 FROM discount_bands b2
  WHERE pub.discount_pct BETWEEN b2.min_discount AND b2.max_discount AND b2.band_id < b.band_id
)
GROUP BY b.band_name
"""

KPI_YEARLY_ROLLUP_SQL = PUBLISHED_SALES + """
SELECT CASE WHEN GROUPING(y, segment_name) = 0 THEN 'year_segment'
            WHEN GROUPING(y, segment_name) = 1 THEN 'year' ELSE 'total' END AS level,
       y AS "Year", segment_name AS "SegmentName",
       CAST(SUM(net_sales) AS DECIMAL(28,2)) AS total_sales,
       CAST(SUM(profit) AS DECIMAL(28,2)) AS total_profit,
       CASE WHEN SUM(net_sales) = 0 THEN 0.0 ELSE CAST(SUM(profit) AS DOUBLE) / CAST(SUM(net_sales) AS DOUBLE) END AS profit_margin
FROM (SELECT *, CAST(year(sale_date) AS INTEGER) AS y FROM pub)
GROUP BY ROLLUP (y, segment_name)
"""

SEGMENT_MONTH_NET_SALES_PIVOT_SQL = PUBLISHED_SALES + """
SELECT strftime(sale_date, '%Y-%m') AS month,
       CAST(COALESCE(SUM(net_sales) FILTER (WHERE segment_name = 'Retail Banking'), 0) AS DECIMAL(28,2)) AS retail_banking,
       CAST(COALESCE(SUM(net_sales) FILTER (WHERE segment_name = 'Private Clients'), 0) AS DECIMAL(28,2)) AS private_clients,
       CAST(COALESCE(SUM(net_sales) FILTER (WHERE segment_name = 'Small Business'), 0) AS DECIMAL(28,2)) AS small_business,
       CAST(COALESCE(SUM(net_sales) FILTER (WHERE segment_name = 'Corporate'), 0) AS DECIMAL(28,2)) AS corporate,
       CAST(COALESCE(SUM(net_sales) FILTER (WHERE segment_name = 'Public Sector'), 0) AS DECIMAL(28,2)) AS public_sector,
       CAST(COALESCE(SUM(net_sales) FILTER (WHERE segment_name NOT IN
            ('Retail Banking', 'Private Clients', 'Small Business', 'Corporate', 'Public Sector')), 0) AS DECIMAL(28,2)) AS other_segments
FROM pub
GROUP BY 1
"""

PRODUCT_SALES_MOM_GROWTH_SQL = PUBLISHED_SALES + """
, m AS (
  SELECT product_name, date_trunc('month', sale_date) AS m, CAST(SUM(net_sales) AS DECIMAL(28,2)) AS net_sales
  FROM pub GROUP BY 1, 2
)
SELECT cur.product_name AS "ProductName", strftime(cur.m, '%Y-%m') AS month, cur.net_sales,
       prev.net_sales AS prev_net_sales,
       CASE WHEN prev.net_sales IS NULL OR prev.net_sales = 0 THEN NULL
            ELSE (CAST(cur.net_sales AS DOUBLE) - CAST(prev.net_sales AS DOUBLE)) / CAST(prev.net_sales AS DOUBLE) END AS growth
FROM m cur LEFT JOIN m prev ON prev.product_name = cur.product_name AND prev.m = cur.m - INTERVAL 1 MONTH
"""

YTD_PROFIT_BY_COUNTRY_SQL = PUBLISHED_SALES + """
, m AS (
  SELECT country_name, CAST(year(sale_date) AS INTEGER) AS y, CAST(month(sale_date) AS INTEGER) AS mo,
         CAST(SUM(profit) AS DECIMAL(28,2)) AS profit
  FROM pub GROUP BY 1, 2, 3
)
SELECT country_name AS "CountryName", y AS "Year", mo AS "MonthNumber", profit,
       CAST(SUM(profit) OVER (PARTITION BY country_name, y ORDER BY mo ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS ytd_profit
FROM m
"""

TOP_PRODUCTS_BY_COUNTRY_SQL = PUBLISHED_SALES + """
, t AS (
  SELECT country_name, product_name, CAST(SUM(net_sales) AS DECIMAL(28,2)) AS total_sales
  FROM pub GROUP BY 1, 2
)
SELECT * FROM (
  SELECT country_name AS "CountryName", product_name AS "ProductName", total_sales,
         CAST(rank() OVER (PARTITION BY country_name ORDER BY total_sales DESC) AS INTEGER) AS sales_rank
  FROM t
) WHERE sales_rank <= 3
"""

COUNTRY_SALES_SHARE_SQL = PUBLISHED_SALES + """
, t AS (
  SELECT CAST(year(sale_date) AS INTEGER) AS y, country_name, CAST(SUM(net_sales) AS DECIMAL(28,2)) AS total_sales
  FROM pub GROUP BY 1, 2
)
SELECT y AS "Year", country_name AS "CountryName", total_sales,
       CASE WHEN SUM(total_sales) OVER (PARTITION BY y) = 0 THEN 0.0
            ELSE CAST(total_sales AS DOUBLE) / CAST(SUM(total_sales) OVER (PARTITION BY y) AS DOUBLE) END AS share
FROM t
"""

KPI_RECONCILIATION_SQL = PUBLISHED_SALES + """
SELECT (SELECT COUNT(*) FROM sale_records) AS n_sale_rows,
       (SELECT COUNT(*) FROM pub) AS n_published_rows,
       (SELECT CAST(SUM(net_sales) AS DECIMAL(28,2)) FROM sale_records) AS net_sales_all,
       (SELECT CAST(SUM(net_sales) AS DECIMAL(28,2)) FROM pub) AS net_sales_view,
       (SELECT CAST(SUM(profit) AS DECIMAL(28,2)) FROM sale_records) AS profit_all,
       (SELECT CAST(SUM(profit) AS DECIMAL(28,2)) FROM pub) AS profit_view
"""

WH_DIM_DATE_SQL = """
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS "DateKey", CAST(d AS DATE) AS "Date",
       CAST(day(d) AS INTEGER) AS "Day", CAST(month(d) AS INTEGER) AS "MonthNumber", monthname(d) AS "MonthName",
       CAST(quarter(d) AS INTEGER) AS "Quarter", CAST(year(d) AS INTEGER) AS "Year",
       CAST(dayofweek(d) + 1 AS INTEGER) AS "DayOfWeek", dayname(d) AS "DayOfWeekName",
       dayofweek(d) IN (0, 6) AS "IsWeekend"
FROM (SELECT unnest(generate_series(MIN(sale_date), MAX(sale_date), INTERVAL 1 DAY)) AS d FROM sale_records)
"""

WH_DIM_DISCOUNT_BAND_SQL = """
SELECT CAST(band_id AS INTEGER) AS "DiscountBandKey", band_name AS "BandName",
       CAST(min_discount AS DECIMAL(5,2)) AS "MinDiscount", CAST(max_discount AS DECIMAL(5,2)) AS "MaxDiscount"
FROM discount_bands
"""

LATE_SALES_REPORT_SQL = """
SELECT strftime(sale_date, '%Y-%m') AS sale_month, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE delay > 30) AS n_late,
       CAST(COALESCE(SUM(net_sales) FILTER (WHERE delay > 30), 0) AS DECIMAL(28,2)) AS late_net_sales,
       CAST(MAX(delay) AS INTEGER) AS max_delay_days
FROM (
  SELECT *, date_diff('day', sale_date, CAST(timezone('UTC', loaded_at) AS DATE)) AS delay
  FROM sale_records WHERE sale_date IS NOT NULL
)
GROUP BY 1
"""

NAME_VARIANT_REPORT_SQL = """
WITH names AS (
  SELECT 'product_name' AS column_name, product_name AS spelling FROM sale_records WHERE product_name IS NOT NULL
  UNION ALL SELECT 'segment_name', segment_name FROM sale_records WHERE segment_name IS NOT NULL
  UNION ALL SELECT 'country_name', country_name FROM sale_records WHERE country_name IS NOT NULL
), counted AS (
  SELECT column_name, spelling, COUNT(*) AS n_rows,
         trim(regexp_replace(strip_accents(lower(spelling)), '\\s+', ' ', 'g')) AS folded_name
  FROM names GROUP BY 1, 2
)
SELECT column_name, folded_name, spelling, n_rows FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY column_name, folded_name) AS k FROM counted
) WHERE k > 1
"""

REFERENCE_COVERAGE_REPORT_SQL = """
SELECT 'segment_name' AS column_name, segment_name AS name, COUNT(*) AS n_rows
FROM sale_records s WHERE segment_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM segment_ref r WHERE r.segment_name = s.segment_name)
GROUP BY 2
UNION ALL
SELECT 'country_name', country_name, COUNT(*)
FROM sale_records s WHERE country_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM country_ref r WHERE r.country_name = s.country_name)
GROUP BY 2
"""

PRODUCT_CATEGORY_CONFLICTS_SQL = """
SELECT product_name, CAST(COUNT(DISTINCT product_category) AS BIGINT) AS n_categories,
       list_sort(list(DISTINCT product_category)) AS categories, MAX(product_category) AS chosen_category
FROM sale_records
WHERE product_name IS NOT NULL AND product_category IS NOT NULL
GROUP BY 1
HAVING COUNT(DISTINCT product_category) >= 2
"""

PRODUCT_CATEGORY_HISTORY_SQL = """
WITH inst AS (
  SELECT product_name, changed_at, arg_max(product_category, change_id) AS product_category
  FROM (SELECT DISTINCT * FROM product_changes)
  GROUP BY 1, 2
), marked AS (
  SELECT *, row_number() OVER w = 1 OR (lag(product_category) OVER w IS DISTINCT FROM product_category) AS starts
  FROM inst WINDOW w AS (PARTITION BY product_name ORDER BY changed_at)
), v AS (
  SELECT product_name, product_category, changed_at AS valid_from FROM marked WHERE starts
)
SELECT product_name, product_category, valid_from,
       lead(valid_from) OVER (PARTITION BY product_name ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY product_name ORDER BY valid_from) IS NULL AS is_current
FROM v
"""

AUDIT_FOREIGN_KEYS_SQL = """
SELECT 'DateKey' AS fk_column, COUNT(*) FILTER (WHERE sale_date IS NULL) AS n_missing, 0 AS n_orphans FROM sale_records
UNION ALL SELECT 'ProductKey', COUNT(*) FILTER (WHERE product_name IS NULL), 0 FROM sale_records
UNION ALL SELECT 'SegmentKey', COUNT(*) FILTER (WHERE segment_name IS NULL), 0 FROM sale_records
UNION ALL SELECT 'CountryKey', COUNT(*) FILTER (WHERE country_name IS NULL), 0 FROM sale_records
UNION ALL SELECT 'DiscountBandKey', COUNT(*) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM discount_bands b WHERE s.discount_pct BETWEEN b.min_discount AND b.max_discount)), 0
  FROM sale_records s
"""

APPROX_NET_SALES_QUANTILES_EXACT_SQL = """
SELECT product_name, COUNT(*) AS n_values,
       CAST(quantile_disc(net_sales, 0.5) AS DECIMAL(18,2)) AS p50,
       CAST(quantile_disc(net_sales, 0.9) AS DECIMAL(18,2)) AS p90,
       CAST(quantile_disc(net_sales, 0.99) AS DECIMAL(18,2)) AS p99
FROM sale_records WHERE product_name IS NOT NULL AND net_sales IS NOT NULL
GROUP BY 1
"""

STREAM_MONTHLY_NET_SALES_SQL = """
SELECT strftime(sale_date, '%Y-%m') AS month, COUNT(*) AS n_rows,
       CAST(COALESCE(SUM(net_sales), 0) AS DECIMAL(28,2)) AS net_sales,
       CAST(COALESCE(SUM(profit), 0) AS DECIMAL(28,2)) AS profit
FROM sale_records
WHERE sale_date IS NOT NULL AND timezone('UTC', loaded_at) <= CAST(sale_date AS TIMESTAMP) + INTERVAL 45 DAY
GROUP BY 1
"""

STREAM_LATE_SALES_QUARANTINE_SQL = """
SELECT sale_id, sale_date, loaded_at,
       CAST(date_diff('day', sale_date, CAST(timezone('UTC', loaded_at) AS DATE)) AS INTEGER) AS delay_days,
       CASE WHEN sale_date IS NULL THEN 'no_date' ELSE 'late' END AS reason
FROM sale_records
WHERE sale_date IS NULL OR timezone('UTC', loaded_at) > CAST(sale_date AS TIMESTAMP) + INTERVAL 45 DAY
"""
