"""Reports over the transaction star: trends, profitability, customers, risk.

All are grouped aggregates over the fact (and its dimensions), so each is one
shuffle on its grouping keys after map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.dates import month_key, utc_date
from finmart.functions.safe import money_sum, ratio_or_null, ratio_or_zero, sum0
from finmart.operators.joins import null_safe_join
from finmart.operators.metrics import fact_customer_join, is_insurance, loss_ratio_parts, positive_loss_ratio


def with_month_year(fact: DataFrame) -> DataFrame:
    """The fact with ``month_year`` as the date dimension gives it (yyyy-MM)."""
    return fact.withColumn("month_year", month_key(F.col("date")))


def monthly_financial_trend(fact: DataFrame) -> DataFrame:
    """Per month: row count, money sums (0 over nothing), churned rows, budget variance %."""
    by_month = with_month_year(fact).groupBy("month_year").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        sum0(F.col("revenue")).alias("total_revenue"),
        sum0(F.col("cost")).alias("total_cost"),
        sum0(F.col("profit")).alias("total_profit"),
        sum0(F.col("budget_amount")).alias("total_budget"),
        sum0(F.col("actual_amount")).alias("total_actual"),
        sum0(F.col("variance")).alias("total_variance"),
        sum0(F.col("claim_amount")).alias("total_claims"),
        F.coalesce(F.sum("churn_flag"), F.lit(0)).cast("long").alias("churned_rows"),
    )
    return by_month.withColumn(
        "budget_variance_pct", ratio_or_zero(F.col("total_actual") - F.col("total_budget"), F.col("total_budget"))
    )


def category_profitability(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per product category: sums, margin and (positive-revenue) loss ratio, with its type."""
    by_cat = fact.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        sum0(F.col("revenue")).alias("total_revenue"),
        sum0(F.col("cost")).alias("total_cost"),
        sum0(F.col("profit")).alias("total_profit"),
        sum0(F.col("claim_amount")).alias("total_claims"),
    )
    out = null_safe_join(by_cat, dim_products, ["product_category"], "left")
    return out.select(
        "product_category",
        "product_type",
        "n_transactions",
        "total_revenue",
        "total_cost",
        "total_profit",
        "total_claims",
        ratio_or_null(F.col("total_profit"), F.col("total_revenue")).alias("profit_margin"),
        positive_loss_ratio(F.col("total_claims"), F.col("total_revenue")).alias("loss_ratio"),
    )


def customer_value_summary(fact: DataFrame) -> DataFrame:
    """Per customer: activity span, revenue, profit, claims, orders and churn."""
    return fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        money_sum(F.col("revenue")).alias("total_revenue"),
        money_sum(F.col("profit")).alias("total_profit"),
        money_sum(F.col("claim_amount")).alias("total_claims"),
        F.coalesce(F.sum("orders_count"), F.lit(0)).cast("long").alias("total_orders"),
        F.max("churn_flag").alias("churned"),
    )


def top_by_rank(df: DataFrame, value: str, k: int, rank_name: str, partition: list[str] | None = None) -> DataFrame:
    """Rows whose rank (1 + number of strictly larger values) is at most ``k``.

    Ties are kept.  With no partition the ranking is global: each map task
    first keeps its own top ``k`` per value rank, so only a few rows per task
    reach the final single ordering.
    """
    present = df.where(F.col(value).isNotNull())
    w = Window.partitionBy(*(partition or [])).orderBy(F.col(value).desc())
    return present.withColumn(rank_name, F.rank().over(w).cast("int")).where(F.col(rank_name) <= k)


def top_customers_by_profit(summary: DataFrame, k: int = 100) -> DataFrame:
    """The customers of rank <= k by total profit, ties kept."""
    return top_by_rank(summary, "total_profit", k, "profit_rank").select(
        "customer_id", "total_profit", "n_transactions", "profit_rank"
    )


def loss_ratio_by_location(cleaned: DataFrame) -> DataFrame:
    """Per location: insurance claims, revenue, loss ratio, and claim-flagged rows."""
    return cleaned.groupBy("location").agg(
        *loss_ratio_parts(),
        F.count_if(F.col("claim_flag") == 1).alias("n_claim_rows"),
    ).select(
        "location",
        "insurance_claims",
        "insurance_revenue",
        positive_loss_ratio(F.col("insurance_claims"), F.col("insurance_revenue")).alias("loss_ratio"),
        "n_claim_rows",
    )


def churn_cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers by month of first transaction; how many of each cohort churned."""
    per_customer = fact.groupBy("customer_id").agg(
        F.min("date").alias("first_date"),
        F.max(F.col("churn_flag") == 1).alias("churned"),
    )
    return (
        per_customer.groupBy(month_key(F.col("first_date")).alias("cohort_month"))
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.count_if(F.col("churned")).alias("n_churned"),
        )
        .withColumn("retention_rate", F.lit(1.0) - F.col("n_churned") / F.col("n_customers"))
    )


def budget_variance_outliers(fact: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Rows whose variance is more than ``threshold`` sample deviations from its category mean.

    Category moments are one small aggregate joined back on the category
    (few rows, so the join is broadcast at run time).
    """
    present = fact.where(F.col("variance").isNotNull())
    moments = present.groupBy("product_category").agg(
        F.avg("variance").alias("_mean"), F.stddev_samp("variance").alias("_sd"), F.count(F.lit(1)).alias("_n")
    )
    scored = null_safe_join(present, moments, ["product_category"]).where((F.col("_n") >= 2) & (F.col("_sd") > 0))
    z = (F.col("variance") - F.col("_mean")) / F.col("_sd")
    return scored.select("transaction_id", "product_category", "variance", z.alias("z_score")).where(
        F.abs(F.col("z_score")) > threshold
    )


def customer_attribute_conflicts(dim_customers: DataFrame) -> DataFrame:
    """Customers with more than one (segment, region, country) combination."""
    return (
        dim_customers.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("n_combinations"),
            F.count_distinct("segment").alias("n_segments"),
            F.count_distinct("region").alias("n_regions"),
            F.count_distinct("country").alias("n_countries"),
        )
        .where(F.col("n_combinations") > 1)
    )


def regional_risk_exposure_by_year(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per year: regions with a deviation and their unweighted mean deviation.

    Uses the same pooled per-customer moments as the overall metric, with the
    year added to the grouping, so the fan-out join is never built.
    """
    v = F.col("variance")
    moments = (
        fact.withColumn("year", F.year("date"))
        .groupBy("year", "customer_id")
        .agg(
            F.count(v).alias("nv"),
            F.avg(v).alias("m"),
            F.coalesce(F.var_pop(v) * F.count(v), F.lit(0.0)).alias("m2"),
        )
        .withColumnRenamed("customer_id", "_cid")
    )
    weights = dim_customers.where(F.col("region").isNotNull()).groupBy("customer_id", "region").agg(
        F.count(F.lit(1)).alias("w")
    )
    parts = moments.join(weights, moments["_cid"].eqNullSafe(weights["customer_id"])).drop("_cid")
    keys = ["year", "region"]
    per_region = parts.groupBy(*keys).agg(
        F.sum(F.col("w") * F.col("nv")).alias("nv"),
        (F.sum(F.col("w") * F.col("nv") * F.col("m")) / F.sum(F.col("w") * F.col("nv"))).alias("mu"),
    )
    spread = (
        parts.join(per_region.select(*keys, "mu"), keys)
        .groupBy(*keys)
        .agg(F.sum(F.col("w") * (F.col("m2") + F.col("nv") * (F.col("m") - F.col("mu")) ** 2)).alias("ss"))
    )
    sd = per_region.join(spread, keys).select(
        "year",
        F.when(F.col("nv") >= 2, F.sqrt(F.greatest(F.col("ss"), F.lit(0.0)) / (F.col("nv") - 1))).alias("sd"),
    )
    years = fact.select(F.year("date").alias("year")).distinct()
    per_year = sd.groupBy("year").agg(F.count("sd").alias("n_regions"), F.avg("sd").alias("regional_risk_exposure"))
    return null_safe_join(years, per_year, ["year"], "left").select(
        F.col("year").cast("int").alias("year"),
        F.coalesce(F.col("n_regions"), F.lit(0)).cast("long").alias("n_regions"),
        "regional_risk_exposure",
    )


def loss_ratio_by_month(fact: DataFrame) -> DataFrame:
    """Insurance loss ratio measure per month (category ignoring case, 0 on a zero divisor)."""
    return (
        with_month_year(fact)
        .groupBy("month_year")
        .agg(*loss_ratio_parts(exact=False))
        .withColumn("loss_ratio", ratio_or_zero(F.col("insurance_claims"), F.col("insurance_revenue")))
    )


def retention_rate_by_segment(cleaned: DataFrame) -> DataFrame:
    """Per segment: distinct customers, distinct churned customers, retention."""
    cid = F.col("customer_id")
    return (
        cleaned.groupBy("segment")
        .agg(
            F.count_distinct(cid).alias("n_customers"),
            F.count_distinct(F.when(F.col("churn_flag") == 1, cid)).alias("n_churned"),
        )
        .withColumn("retention_rate", F.lit(1.0) - ratio_or_zero(F.col("n_churned"), F.col("n_customers")))
    )


def budget_variance_pct_by_region(cleaned: DataFrame) -> DataFrame:
    """Per region: budget and actual sums and (actual - budget) / budget, 0 on a zero budget."""
    return (
        cleaned.groupBy("region")
        .agg(sum0(F.col("budget_amount")).alias("total_budget"), sum0(F.col("actual_amount")).alias("total_actual"))
        .withColumn(
            "budget_variance_pct", ratio_or_zero(F.col("total_actual") - F.col("total_budget"), F.col("total_budget"))
        )
    )


def customer_retention_trend(fact: DataFrame) -> DataFrame:
    """Per month: its customers, those with a churned row in it, and the share that stayed."""
    churned = F.count_distinct(F.when(F.col("churn_flag") == 1, F.col("customer_id")))
    counts = with_month_year(fact).groupBy("month_year").agg(F.count_distinct("customer_id").alias("n_customers"), churned.alias("n_churned"))
    return counts.withColumn("retention_rate", 1 - F.col("n_churned") / F.col("n_customers"))


def _month_number(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d)


def claims_development(cleaned: DataFrame) -> DataFrame:
    """Insurance claims and revenue of each month as they had arrived by every later month.

    ``development_month`` counts months from the month of the date to that of the arrival
    (UTC); earlier or unknown arrivals count as 0.  Every month has a row up to the latest
    arrival of all, also where nothing arrived.  Rows without a date don't count.
    Only sums by month are joined and ordered.
    """
    arrived = utc_date(F.col("received_at"))
    lag = F.greatest(F.lit(0), F.coalesce(_month_number(arrived) - _month_number(F.col("date")), F.lit(0)))
    rows = cleaned.where(is_insurance() & F.col("date").isNotNull())
    sums = rows.groupBy(F.trunc("date", "month").alias("origin"), lag.alias("development_month")).agg(
        sum0(F.col("claim_amount")).alias("claims"), sum0(F.col("revenue")).alias("income"), F.max(arrived).alias("last")
    )
    last = F.max(F.max("last")).over(Window.partitionBy())
    spans = sums.groupBy("origin").agg(F.greatest(F.lit(0), _month_number(last) - _month_number(F.col("origin"))).alias("months"))
    grid = spans.select("origin", F.explode(F.sequence(F.lit(0), F.coalesce("months", F.lit(0)))).alias("development_month"))
    so_far = Window.partitionBy("origin").orderBy("development_month")
    grown = grid.join(sums, ["origin", "development_month"], "left").select(
        month_key(F.col("origin")).alias("origin_month"),
        "development_month",
        F.coalesce(F.sum("claims").over(so_far), F.lit(0.0)).alias("cumulative_claims"),
        F.coalesce(F.sum("income").over(so_far), F.lit(0.0)).alias("cumulative_revenue"),
    )
    return grown.withColumn("loss_ratio", positive_loss_ratio(F.col("cumulative_claims"), F.col("cumulative_revenue")))


def claims_reserves(cleaned: DataFrame, valued_at: Column) -> DataFrame:
    """Claims expected after ``valued_at`` for each month, by how earlier months developed, and those that came since.

    The chain-ladder method: a development month's factor is the growth of all
    months that went through it.  A month's claims so far grow by the
    factors of all development months still ahead of it.
    """
    known = F.col("received_at") < valued_at
    triangle = claims_development(cleaned.where(known))
    by_origin = Window.partitionBy("origin_month").orderBy("development_month")
    steps = triangle.withColumn("next", F.lead("cumulative_claims").over(by_origin))
    now, then = F.sum(F.when(F.col("next").isNotNull(), F.col("cumulative_claims"))), F.sum("next")
    factors = steps.groupBy("development_month").agg(F.when((now > 0) & (then > 0), then / now).otherwise(1.0).alias("factor"))
    # a few dozen development months
    ahead = Window.orderBy("development_month").rowsBetween(0, Window.unboundedFollowing)
    growth = factors.withColumn("ultimate_factor", F.aggregate(F.collect_list("factor").over(ahead), F.lit(1.0), lambda a, b: a * b))
    latest = triangle.groupBy("origin_month").agg(
        F.max("development_month").alias("development_month"), F.max_by("cumulative_claims", "development_month").alias("claims_to_date")
    )
    later = cleaned.where(is_insurance() & ~known).groupBy(month_key(F.col("date")).alias("origin_month")).agg(sum0(F.col("claim_amount")).alias("since"))
    expected = F.round(F.col("claims_to_date") * (F.col("ultimate_factor") - 1))
    return latest.join(growth, "development_month").join(later, "origin_month", "left").select(
        "origin_month", "development_month", "claims_to_date", "ultimate_factor", expected.alias("expected_claims"), F.coalesce("since", F.lit(0.0)).alias("claims_since")
    )


def correction_impact(cleaned_rows: DataFrame) -> DataFrame:
    """Monthly transactions, revenue and spend by the first and by the latest delivery of every transaction.

    Takes every cleaned row.  Partial aggregation keeps two rows for each id and task.
    """
    row = F.struct("date", "revenue", "actual_amount")
    ends = cleaned_rows.groupBy("transaction_id").agg(F.min_by(row, "_row_id").alias("first"), F.max_by(row, "_row_id").alias("latest"))
    sides = ends.select(F.explode(F.array(*[F.struct(F.lit(s).alias("side"), f"{s}.*") for s in ("first", "latest")])).alias("r")).select("r.*")
    of = {s: F.col("side") == s for s in ("first", "latest")}
    return sides.groupBy(month_key(F.col("date")).alias("month_year")).agg(
        *[F.count_if(test).alias(f"n_{s}") for s, test in of.items()],
        *[sum0(F.when(test, F.col(c))).alias(f"{name}_{s}") for name, c in (("revenue", "revenue"), ("actual", "actual_amount")) for s, test in of.items()],
    )


__all__ = [
    "budget_variance_outliers",
    "budget_variance_pct_by_region",
    "category_profitability",
    "churn_cohort_retention",
    "claims_development",
    "claims_reserves",
    "correction_impact",
    "customer_attribute_conflicts",
    "customer_value_summary",
    "fact_customer_join",
    "is_insurance",
    "loss_ratio_by_location",
    "loss_ratio_by_month",
    "monthly_financial_trend",
    "regional_risk_exposure_by_year",
    "retention_rate_by_segment",
    "top_customers_by_profit",
]
