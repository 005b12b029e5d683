"""Independent SQL statements of the transaction jobs, for checking them with DuckDB.

``CLEANED`` restates stage one over ``raw_transactions`` in plain SQL: NA
tokens, strict parsing, title case (each run of letters capitalised), exact
medians and modes over all rows, keep-first by ``_row_id`` and absolute
amounts.  Each report constant adds its own query on top.
"""

from finmart.functions.text import NA_TOKENS, WHITESPACE

_TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS) + ")"
_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
_TEXT = (
    "transaction_id", "date", "customer_id", "segment", "region", "country", "product_category",
    "budget_amount", "actual_amount", "cost", "revenue", "claim_flag", "claim_amount", "churn_flag",
    "orders_count", "source_file", "memo",
)


def _na(c: str) -> str:
    return f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END AS {c}"


def _title(c: str) -> str:
    pieces = f"regexp_extract_all(trim({c}, {_WS}), '\\p{{L}}+|\\P{{L}}+')"
    cased = f"list_transform({pieces}, lambda p: CASE WHEN regexp_matches(p, '^\\p{{L}}') THEN upper(p[1]) || lower(p[2:]) ELSE p END)"
    return f"array_to_string({cased}, '')"


def _amount(c: str) -> str:
    return f"CAST(replace(replace(trim(replace({c}, 'NA ', ''), {_WS}), ' ', ''), ',', '.') AS DOUBLE)"


def _flag(c: str) -> str:
    t = f"trim({c}, {_WS})"
    return (
        f"CASE WHEN {t} IN ('True', 'TRUE', 'true') THEN 1 WHEN {t} IN ('False', 'FALSE', 'false') THEN 0 "
        f"ELSE CAST(trunc(CAST({t} AS DOUBLE)) AS INTEGER) END"
    )


def _mode(c: str) -> str:
    return f"(SELECT {c} FROM n WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY COUNT(*) DESC, {c} LIMIT 1) AS mode_{c}"


_AMOUNTS = ("budget_amount", "actual_amount", "cost", "revenue", "claim_amount")

NORMALIZED = f"""
t AS (
  SELECT _row_id, {", ".join(_na(c) for c in _TEXT)}, received_at FROM raw_transactions
), n AS (
  SELECT _row_id, transaction_id,
         CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date,
         COALESCE(customer_id, 'ANONYMOUS') AS customer_id,
         {_title("segment")} AS segment,
         replace(region, 'Westrn Cape', 'Western Cape') AS region,
         {_title("country")} AS country,
         {_title("product_category")} AS product_category,
         {", ".join(f"{_amount(c)} AS {c}" for c in _AMOUNTS)},
         {_flag("claim_flag")} AS claim_flag,
         {_flag("churn_flag")} AS churn_flag,
         CAST(trim(orders_count, {_WS}) AS INTEGER) AS orders_count,
         source_file, received_at, memo
  FROM t
), fills AS (
  SELECT {", ".join(f"median({c}) AS median_{c}" for c in _AMOUNTS)}, MAX(date) AS latest_date,
         {_mode("segment")}, {_mode("product_category")}, {_mode("country")}
  FROM n
)"""

CLEANED = f"""
WITH {NORMALIZED.strip()}, filled AS (
  SELECT n._row_id, n.transaction_id, COALESCE(n.date, f.latest_date) AS date, n.customer_id,
         COALESCE(n.segment, f.mode_segment) AS segment, n.region,
         COALESCE(n.country, f.mode_country) AS country,
         COALESCE(n.product_category, f.mode_product_category) AS product_category,
         {", ".join(f"COALESCE(n.{c}, f.median_{c}) AS {c}" for c in _AMOUNTS)},
         n.claim_flag, n.churn_flag, n.orders_count,
         n.region || ', ' || COALESCE(n.country, f.mode_country) AS location,
         n.source_file, n.received_at, n.memo
  FROM n CROSS JOIN fills f
), cleaned AS (
  SELECT _row_id, transaction_id, date, customer_id, segment, region, country, product_category,
         abs(budget_amount) AS budget_amount, abs(actual_amount) AS actual_amount, abs(cost) AS cost,
         abs(revenue) AS revenue, claim_flag, claim_amount, churn_flag, orders_count, location,
         source_file, received_at, memo
  FROM filled
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _row_id) = 1
), rb AS (
  SELECT * REPLACE (NULLIF(segment, '') AS segment, NULLIF(country, '') AS country,
                    NULLIF(product_category, '') AS product_category)
  FROM cleaned
), fact AS (
  SELECT transaction_id, date, customer_id, product_category, budget_amount, actual_amount, cost, revenue,
         claim_flag, claim_amount, churn_flag, orders_count,
         revenue - cost AS profit, actual_amount - budget_amount AS variance,
         CASE WHEN budget_amount <> 0 THEN (actual_amount - budget_amount) / budget_amount END AS variance_pct
  FROM rb
), dimc AS (
  SELECT DISTINCT customer_id, segment, region, country FROM rb
), joined AS (
  SELECT fact.*, d.segment, d.region, d.country FROM fact JOIN dimc d ON fact.customer_id IS NOT DISTINCT FROM d.customer_id
)
"""

CLEAN_TRANSACTION_FEED_SQL = CLEANED + "SELECT * FROM cleaned"

CLEANING_FILL_VALUES_SQL = f"WITH {NORMALIZED.strip()} SELECT * FROM fills"

FACT_TRANSACTIONS_SQL = CLEANED + "SELECT * FROM fact"

DIM_CUSTOMERS_SQL = CLEANED + "SELECT * FROM dimc"

DIM_DATE_SQL = CLEANED + """
SELECT date, CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month,
       CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       strftime(date, '%Y-%m') AS month_year
FROM (SELECT DISTINCT date FROM fact WHERE date IS NOT NULL)
"""

DIM_PRODUCTS_SQL = CLEANED + """
SELECT product_category,
       CASE WHEN product_category IN ('Insurance', 'Loans') THEN 'Risk Products' ELSE 'Transactional Products' END AS product_type
FROM (SELECT DISTINCT product_category FROM fact)
"""

FACT_CUSTOMER_JOIN_SQL = CLEANED + "SELECT * FROM joined"

REGIONAL_VARIANCE_STDDEV_SQL = CLEANED + """
SELECT region, COUNT(*) AS n_rows, stddev_samp(variance) AS variance_stddev
FROM joined WHERE region IS NOT NULL GROUP BY region
"""

DASHBOARD_PREP_SQL = CLEANED + """
, totals AS (
  SELECT COALESCE(SUM(revenue), 0) AS total_revenue, COALESCE(SUM(cost), 0) AS total_cost,
         COALESCE(SUM(profit), 0) AS total_profit, COALESCE(SUM(budget_amount), 0) AS total_budget,
         COALESCE(SUM(actual_amount), 0) AS total_actual_spend, AVG(variance) AS avg_budget_variance,
         AVG(variance_pct) AS avg_budget_variance_pct,
         COALESCE(SUM(claim_amount) FILTER (WHERE product_category = 'Insurance'), 0) AS ic,
         COALESCE(SUM(revenue) FILTER (WHERE product_category = 'Insurance'), 0) AS ir,
         COALESCE(SUM(churn_flag), 0) AS churned, COALESCE(SUM(orders_count), 0) AS orders
  FROM fact
), cust AS (
  SELECT CAST(greatest(1, COUNT(DISTINCT customer_id)) AS BIGINT) AS total_customers FROM dimc
), risk AS (
  SELECT AVG(sd) AS regional_risk_exposure FROM (
    SELECT stddev_samp(variance) AS sd FROM joined WHERE region IS NOT NULL GROUP BY region)
)
SELECT total_revenue, total_cost, total_profit, total_budget, total_actual_spend, avg_budget_variance,
       avg_budget_variance_pct, CASE WHEN ir > 0 THEN ic / ir ELSE 0.0 END AS loss_ratio, total_customers,
       1 - churned / total_customers AS customer_retention_rate,
       CAST(orders AS DOUBLE) / total_customers AS avg_orders_per_customer, regional_risk_exposure
FROM totals, cust, risk
"""

DAX_MEASURES_SQL = CLEANED + """
SELECT CASE WHEN COALESCE(SUM(revenue) FILTER (WHERE lower(product_category) = 'insurance'), 0) = 0 THEN 0.0
            ELSE SUM(claim_amount) FILTER (WHERE lower(product_category) = 'insurance')
                 / SUM(revenue) FILTER (WHERE lower(product_category) = 'insurance') END AS loss_ratio_measure,
       1 - CASE WHEN COUNT(DISTINCT customer_id) = 0 THEN 0.0
                ELSE CAST(COUNT(DISTINCT customer_id) FILTER (WHERE churn_flag = 1) AS DOUBLE) / COUNT(DISTINCT customer_id) END
         AS retention_rate_measure,
       CASE WHEN COALESCE(SUM(budget_amount), 0) = 0 THEN 0.0
            ELSE (COALESCE(SUM(actual_amount), 0) - SUM(budget_amount)) / SUM(budget_amount) END AS budget_variance_pct_measure
FROM fact
"""

MONTHLY_FINANCIAL_TREND_SQL = CLEANED + """
SELECT strftime(date, '%Y-%m') AS month_year, COUNT(*) AS n_transactions,
       COALESCE(SUM(revenue), 0) AS total_revenue, COALESCE(SUM(cost), 0) AS total_cost,
       COALESCE(SUM(profit), 0) AS total_profit, COALESCE(SUM(budget_amount), 0) AS total_budget,
       COALESCE(SUM(actual_amount), 0) AS total_actual, COALESCE(SUM(variance), 0) AS total_variance,
       COALESCE(SUM(claim_amount), 0) AS total_claims, CAST(COALESCE(SUM(churn_flag), 0) AS BIGINT) AS churned_rows,
       CASE WHEN COALESCE(SUM(budget_amount), 0) = 0 THEN 0.0
            ELSE (COALESCE(SUM(actual_amount), 0) - SUM(budget_amount)) / SUM(budget_amount) END AS budget_variance_pct
FROM fact GROUP BY 1
"""

CATEGORY_PROFITABILITY_SQL = CLEANED + """
SELECT product_category,
       CASE WHEN product_category IN ('Insurance', 'Loans') THEN 'Risk Products' ELSE 'Transactional Products' END AS product_type,
       COUNT(*) AS n_transactions, COALESCE(SUM(revenue), 0) AS total_revenue, COALESCE(SUM(cost), 0) AS total_cost,
       COALESCE(SUM(profit), 0) AS total_profit, COALESCE(SUM(claim_amount), 0) AS total_claims,
       CASE WHEN COALESCE(SUM(revenue), 0) <> 0 THEN COALESCE(SUM(profit), 0) / SUM(revenue) END AS profit_margin,
       CASE WHEN COALESCE(SUM(revenue), 0) > 0 THEN COALESCE(SUM(claim_amount), 0) / SUM(revenue) ELSE 0.0 END AS loss_ratio
FROM fact GROUP BY product_category
"""

CUSTOMER_VALUE_SUMMARY_SQL = CLEANED + """
SELECT customer_id, COUNT(*) AS n_transactions, MIN(date) AS first_date, MAX(date) AS last_date,
       SUM(revenue) AS total_revenue, SUM(profit) AS total_profit, SUM(claim_amount) AS total_claims,
       CAST(COALESCE(SUM(orders_count), 0) AS BIGINT) AS total_orders, MAX(churn_flag) AS churned
FROM fact GROUP BY customer_id
"""

TOP_CUSTOMERS_BY_PROFIT_SQL = CLEANED + """
SELECT * FROM (
  SELECT customer_id, SUM(profit) AS total_profit, COUNT(*) AS n_transactions,
         CAST(rank() OVER (ORDER BY SUM(profit) DESC) AS INTEGER) AS profit_rank
  FROM fact GROUP BY customer_id HAVING SUM(profit) IS NOT NULL
) WHERE profit_rank <= 100
"""

LOSS_RATIO_BY_LOCATION_SQL = CLEANED + """
SELECT location,
       COALESCE(SUM(claim_amount) FILTER (WHERE product_category = 'Insurance'), 0) AS insurance_claims,
       COALESCE(SUM(revenue) FILTER (WHERE product_category = 'Insurance'), 0) AS insurance_revenue,
       CASE WHEN COALESCE(SUM(revenue) FILTER (WHERE product_category = 'Insurance'), 0) > 0
            THEN COALESCE(SUM(claim_amount) FILTER (WHERE product_category = 'Insurance'), 0)
                 / SUM(revenue) FILTER (WHERE product_category = 'Insurance') ELSE 0.0 END AS loss_ratio,
       COUNT(*) FILTER (WHERE claim_flag = 1) AS n_claim_rows
FROM cleaned GROUP BY location
"""

CHURN_COHORT_RETENTION_SQL = CLEANED + """
SELECT strftime(first_date, '%Y-%m') AS cohort_month, COUNT(*) AS n_customers,
       COUNT(*) FILTER (WHERE churned) AS n_churned,
       1 - CAST(COUNT(*) FILTER (WHERE churned) AS DOUBLE) / COUNT(*) AS retention_rate
FROM (SELECT customer_id, MIN(date) AS first_date, bool_or(churn_flag = 1) AS churned FROM fact GROUP BY customer_id)
GROUP BY 1
"""

BUDGET_VARIANCE_OUTLIERS_SQL = CLEANED + """
SELECT transaction_id, product_category, variance, z_score FROM (
  SELECT transaction_id, product_category, variance,
         (variance - AVG(variance) OVER w) / stddev_samp(variance) OVER w AS z_score,
         COUNT(*) OVER w AS k, stddev_samp(variance) OVER w AS sd
  FROM fact WHERE variance IS NOT NULL
  WINDOW w AS (PARTITION BY product_category)
) WHERE k >= 2 AND sd > 0 AND abs(z_score) > 3
"""

CUSTOMER_ATTRIBUTE_CONFLICTS_SQL = CLEANED + """
SELECT customer_id, COUNT(*) AS n_combinations, COUNT(DISTINCT segment) AS n_segments,
       COUNT(DISTINCT region) AS n_regions, COUNT(DISTINCT country) AS n_countries
FROM dimc GROUP BY customer_id HAVING COUNT(*) > 1
"""

REGIONAL_RISK_EXPOSURE_BY_YEAR_SQL = CLEANED + """
SELECT y AS year, COUNT(sd) AS n_regions, AVG(sd) AS regional_risk_exposure FROM (
  SELECT CAST(year(date) AS INTEGER) AS y, region, stddev_samp(variance) AS sd
  FROM joined WHERE region IS NOT NULL GROUP BY 1, 2
) GROUP BY y
"""

LOSS_RATIO_BY_MONTH_SQL = CLEANED + """
SELECT strftime(date, '%Y-%m') AS month_year,
       COALESCE(SUM(claim_amount) FILTER (WHERE lower(product_category) = 'insurance'), 0) AS insurance_claims,
       COALESCE(SUM(revenue) FILTER (WHERE lower(product_category) = 'insurance'), 0) AS insurance_revenue,
       CASE WHEN COALESCE(SUM(revenue) FILTER (WHERE lower(product_category) = 'insurance'), 0) = 0 THEN 0.0
            ELSE COALESCE(SUM(claim_amount) FILTER (WHERE lower(product_category) = 'insurance'), 0)
                 / SUM(revenue) FILTER (WHERE lower(product_category) = 'insurance') END AS loss_ratio
FROM fact GROUP BY 1
"""

RETENTION_RATE_BY_SEGMENT_SQL = CLEANED + """
SELECT segment, COUNT(DISTINCT customer_id) AS n_customers,
       COUNT(DISTINCT customer_id) FILTER (WHERE churn_flag = 1) AS n_churned,
       1 - CASE WHEN COUNT(DISTINCT customer_id) = 0 THEN 0.0
                ELSE CAST(COUNT(DISTINCT customer_id) FILTER (WHERE churn_flag = 1) AS DOUBLE) / COUNT(DISTINCT customer_id) END
         AS retention_rate
FROM rb GROUP BY segment
"""

BUDGET_VARIANCE_PCT_BY_REGION_SQL = CLEANED + """
SELECT region, COALESCE(SUM(budget_amount), 0) AS total_budget, COALESCE(SUM(actual_amount), 0) AS total_actual,
       CASE WHEN COALESCE(SUM(budget_amount), 0) = 0 THEN 0.0
            ELSE (COALESCE(SUM(actual_amount), 0) - SUM(budget_amount)) / SUM(budget_amount) END AS budget_variance_pct
FROM cleaned GROUP BY region
"""

DEDUPE_TRANSACTIONS_SQL = """
SELECT * FROM raw_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _row_id) = 1
"""

DUPLICATE_TRANSACTION_REPORT_SQL = f"""
WITH t AS (SELECT _row_id, {", ".join(_na(c) for c in _TEXT[:15])} FROM raw_transactions)
SELECT transaction_id, COUNT(*) AS n_rows,
       COUNT(DISTINCT ({", ".join(_TEXT[:15])})) AS n_versions,
       MIN(_row_id) AS first_row_id, MAX(_row_id) AS last_row_id
FROM t GROUP BY transaction_id HAVING COUNT(*) > 1
"""

STREAM_TRANSACTION_INGEST_SQL = f"""
WITH {NORMALIZED.strip()}
SELECT _row_id, transaction_id, date, customer_id, segment, region, country, product_category,
       abs(budget_amount) AS budget_amount, abs(actual_amount) AS actual_amount, abs(cost) AS cost,
       abs(revenue) AS revenue, claim_flag, claim_amount, churn_flag, orders_count,
       region || ', ' || country AS location, received_at
FROM n
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _row_id) = 1
"""

STREAM_CLAIMS_TOTALS_SQL = f"""
WITH {NORMALIZED.strip()}, accepted AS (
  SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _row_id) = 1
)
SELECT product_category, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE claim_flag = 1) AS n_claims,
       COALESCE(SUM(claim_amount), 0) AS total_claims, COALESCE(SUM(abs(revenue)), 0) AS total_revenue
FROM accepted GROUP BY product_category
"""

STREAM_FEED_QUALITY_COUNTS_SQL = f"""
SELECT source_file, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE customer_id IS NULL OR customer_id IN {_TOKENS}) AS n_missing_customer,
       COUNT(*) FILTER (WHERE try_strptime(date, '%Y-%m-%d') IS NULL) AS n_bad_date,
       COUNT(*) FILTER (WHERE {" OR ".join(f"{c} IS NULL OR {c} IN {_TOKENS}" for c in _AMOUNTS)}) AS n_missing_amount,
       MIN(received_at) AS first_received_at, MAX(received_at) AS last_received_at
FROM raw_transactions GROUP BY source_file
"""

READ_TRANSACTION_CSV_SQL = f"""
SELECT _row_id, {", ".join(_na(c) for c in _TEXT[:16])},
       strftime(timezone('UTC', received_at), '%Y-%m-%dT%H:%M:%S.%fZ') AS received_at, {_na("memo")}
FROM raw_transactions
"""

_NUMBER = "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"


def _display(c: str) -> str:
    return f"translate(format('{{:,.2f}}', {c}), ',.', ' ,') AS {c}"


DISPLAY_TRANSACTION_FEED_SQL = CLEANED + f"""
SELECT * REPLACE ({", ".join(_display(c) for c in _AMOUNTS)}) FROM cleaned
"""

CLEANED_FEED_PARTITIONED_SQL = CLEANED + """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, COUNT(*) AS n_rows,
       COALESCE(SUM(revenue), 0) AS total_revenue
FROM cleaned GROUP BY 1, 2
"""


def _invalid(c: str) -> str:
    trimmed = f"trim({c}, {_WS})"
    if c == "date":
        return f"try_strptime({c}, '%Y-%m-%d') IS NULL"
    if c in _AMOUNTS:
        text = f"replace(replace(trim(replace({c}, 'NA ', ''), {_WS}), ' ', ''), ',', '.')"
        return f"NOT regexp_full_match({text}, {_NUMBER})"
    if c in ("claim_flag", "churn_flag"):
        return f"NOT (regexp_full_match({trimmed}, {_NUMBER}) OR {trimmed} IN ('True', 'TRUE', 'true', 'False', 'FALSE', 'false'))"
    if c == "orders_count":
        return f"NOT regexp_full_match({trimmed}, '^[+-]?[0-9]+$')"
    if c in ("segment", "region", "country", "product_category"):
        return f"{trimmed} = ''"
    return "false"


FEED_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE {c} IS NULL OR {c} IN {_TOKENS}) AS n_missing,
       COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN {_TOKENS} AND {_invalid(c)}) AS n_invalid,
       COUNT(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, {_WS}) <> {c}) AS n_untrimmed
FROM raw_transactions"""
    for c in _TEXT[:15]
)

TRANSACTION_DEFECTS_SQL = f"""
WITH t AS (SELECT _row_id, {", ".join(_na(c) for c in _TEXT[:15])} FROM raw_transactions),
f AS (SELECT *, MIN(_row_id) OVER (PARTITION BY transaction_id) AS first_row FROM t)
SELECT _row_id, transaction_id, 'missing_id' AS defect FROM f WHERE transaction_id IS NULL
UNION ALL SELECT _row_id, transaction_id, 'repeated_id' FROM f WHERE _row_id > first_row
UNION ALL SELECT _row_id, transaction_id, 'bad_date' FROM f WHERE try_strptime(date, '%Y-%m-%d') IS NULL
UNION ALL SELECT _row_id, transaction_id, 'missing_customer' FROM f WHERE customer_id IS NULL
UNION ALL SELECT _row_id, transaction_id, 'missing_category' FROM f
  WHERE {" OR ".join(f"{c} IS NULL OR trim({c}, {_WS}) = ''" for c in ("segment", "product_category", "country"))}
UNION ALL SELECT _row_id, transaction_id, 'missing_amount' FROM f WHERE {" OR ".join(f"{c} IS NULL" for c in _AMOUNTS)}
UNION ALL SELECT _row_id, transaction_id, 'misspelled_region' FROM f WHERE contains(region, 'Westrn Cape')
"""
