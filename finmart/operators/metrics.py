"""Dashboard metrics over the transaction star.

The twelve dashboard metrics are one aggregate over the fact, one over the
customer dimension and the regional risk figure, cross-joined as one row.
The regional standard deviation needs the fact joined to every attribute
combination of its customer; rather than materialising that fan-out, it is
computed from per-customer moments (count, mean, squared deviation) and
per-(customer, region) combination counts, pooled as Chan, Golub and LeVeque
(1983) describe.  The result equals the plain join's up to rounding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.functions.safe import ratio_or_zero, sum0
from finmart.operators.joins import null_safe_join

INSURANCE = "Insurance"
#: Rows that one task should give at most, about, when the fact is joined to its customers.
JOINED_AT_ONCE = 5_000_000

# Display names of the twelve dashboard metrics, in export order.
METRIC_NAMES = {
    "total_revenue": "Total Revenue",
    "total_cost": "Total Cost",
    "total_profit": "Total Profit",
    "total_budget": "Total Budget",
    "total_actual_spend": "Total Actual Spend",
    "avg_budget_variance": "Avg Budget Variance",
    "avg_budget_variance_pct": "Avg Budget Variance %",
    "loss_ratio": "Loss Ratio",
    "total_customers": "Total Customers",
    "customer_retention_rate": "Customer Retention Rate",
    "avg_orders_per_customer": "Avg Orders per Customer",
    "regional_risk_exposure": "Regional Risk Exposure",
}

# The three dashboard measures, exported as formula text for the BI tool.
DAX_FORMULAS = {
    "Loss Ratio": """
            Loss Ratio = 
            VAR total_claims = CALCULATE(SUM(fact_transactions[claim_amount]), 
                                  fact_transactions[product_category] = "Insurance")
            VAR total_premiums = CALCULATE(SUM(fact_transactions[revenue]), 
                                     fact_transactions[product_category] = "Insurance")
            RETURN DIVIDE(total_claims, total_premiums, 0)""",
    "Customer Retention Rate": """
            Retention Rate = 
            VAR total_customers = DISTINCTCOUNT(fact_transactions[customer_id])
            VAR churned_customers = CALCULATE(DISTINCTCOUNT(fact_transactions[customer_id]), 
                                       fact_transactions[churn_flag] = 1)
            RETURN 1 - DIVIDE(churned_customers, total_customers, 0)""",
    "Budget Variance %": """
            Budget Variance % = 
            DIVIDE(
                SUM(fact_transactions[actual_amount]) - SUM(fact_transactions[budget_amount]),
                SUM(fact_transactions[budget_amount]),
                0
            )""",
}


def is_insurance(exact: bool = True) -> Column:
    c = F.col("product_category")
    return (c == INSURANCE) if exact else (F.lower(c) == INSURANCE.lower())


def loss_ratio_parts(exact: bool = True) -> list[Column]:
    """Aggregates: insurance claims and insurance revenue (0 over nothing)."""
    ins = is_insurance(exact)
    return [
        sum0(F.when(ins, F.col("claim_amount"))).alias("insurance_claims"),
        sum0(F.when(ins, F.col("revenue"))).alias("insurance_revenue"),
    ]


def positive_loss_ratio(claims: Column, revenue: Column) -> Column:
    """claims / revenue when revenue is positive, else 0 (stage-two rule)."""
    return F.when(revenue > 0, claims / revenue).otherwise(F.lit(0.0))


def _customer_moments(fact: DataFrame) -> DataFrame:
    """Per customer: rows, present variances, their mean and squared deviation."""
    v = F.col("variance")
    return fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(v).alias("nv"),
        F.avg(v).alias("m"),
        F.coalesce(F.var_pop(v) * F.count(v), F.lit(0.0)).alias("m2"),
    )


def _combination_weights(dim_customers: DataFrame) -> DataFrame:
    """Per (customer, region): how many dimension rows (combinations) it has."""
    return (
        dim_customers.where(F.col("region").isNotNull())
        .groupBy("customer_id", "region")
        .agg(F.count(F.lit(1)).alias("w"))
    )


def regional_variance_stddev(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per region of the customer-joined fact: joined rows and sample std of variance.

    Rows with a NULL region drop out; fewer than two present values give NULL.
    Same numbers as grouping the fan-out join, without building it.
    """
    moments = _customer_moments(fact).withColumnRenamed("customer_id", "_cid")
    weights = _combination_weights(dim_customers)
    parts = moments.join(weights, moments["_cid"].eqNullSafe(weights["customer_id"])).drop("_cid")
    per_region = parts.groupBy("region").agg(
        F.sum(F.col("w") * F.col("n_rows")).alias("n_rows"),
        F.sum(F.col("w") * F.col("nv")).alias("nv"),
        (F.sum(F.col("w") * F.col("nv") * F.col("m")) / F.sum(F.col("w") * F.col("nv"))).alias("mu"),
    )
    spread = (
        parts.join(per_region.select("region", "mu"), "region")
        .groupBy("region")
        .agg(F.sum(F.col("w") * (F.col("m2") + F.col("nv") * (F.col("m") - F.col("mu")) ** 2)).alias("ss"))
    )
    return per_region.join(spread, "region").select(
        "region",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.when(F.col("nv") >= 2, F.sqrt(F.greatest(F.col("ss"), F.lit(0.0)) / (F.col("nv") - 1))).alias("variance_stddev"),
    )


def fact_customer_join(fact: DataFrame, dim_customers: DataFrame, rows_at_once: int = JOINED_AT_ONCE) -> DataFrame:
    """Every fact row once per attribute combination of its customer.

    Inner equi-join on customer_id, NULL matching NULL.  The output grows as
    rows x combinations.  A few busy customers make up most of it from little
    input, so the fact rows of a customer are dealt to several joins, each with
    all combinations, that give about ``rows_at_once`` rows each.
    """
    key = ["customer_id"]
    sizes = null_safe_join(fact.groupBy(key).agg(F.count(F.lit(1)).alias("_n")), dim_customers.groupBy(key).agg(F.count(F.lit(1)).alias("_k")), key)
    # as many rows as there are customers with over ``rows_at_once`` joined rows
    busy = F.broadcast(sizes.where(F.col("_n") * F.col("_k") > rows_at_once).select(*key, F.ceil(F.col("_n") * F.col("_k") / rows_at_once).alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    rows = null_safe_join(fact, busy, key, "left").select(*fact.columns, F.pmod(F.xxhash64(*fact.columns), parts).alias("_part"))
    combinations = null_safe_join(dim_customers, busy, key, "left").select(*dim_customers.columns, F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("_part"))
    return null_safe_join(rows, combinations, [*key, "_part"]).drop("_part")


def regional_risk_exposure(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """One row: unweighted mean of the present regional standard deviations."""
    return regional_variance_stddev(fact, dim_customers).agg(F.avg("variance_stddev").alias("regional_risk_exposure"))


def dashboard_metrics(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """The twelve dashboard metrics as one row (stage two's summary)."""
    totals = fact.agg(
        sum0(F.col("revenue")).alias("total_revenue"),
        sum0(F.col("cost")).alias("total_cost"),
        sum0(F.col("profit")).alias("total_profit"),
        sum0(F.col("budget_amount")).alias("total_budget"),
        sum0(F.col("actual_amount")).alias("total_actual_spend"),
        F.avg("variance").alias("avg_budget_variance"),
        F.avg("variance_pct").alias("avg_budget_variance_pct"),
        *loss_ratio_parts(),
        F.coalesce(F.sum("churn_flag"), F.lit(0)).alias("_churned"),
        F.coalesce(F.sum("orders_count"), F.lit(0)).alias("_orders"),
    )
    customers = dim_customers.agg(
        F.greatest(F.lit(1), F.count_distinct("customer_id")).cast("long").alias("total_customers")
    )
    risk = regional_risk_exposure(fact, dim_customers)
    row = totals.crossJoin(customers).crossJoin(risk)
    n = F.col("total_customers")
    return row.select(
        "total_revenue",
        "total_cost",
        "total_profit",
        "total_budget",
        "total_actual_spend",
        "avg_budget_variance",
        "avg_budget_variance_pct",
        positive_loss_ratio(F.col("insurance_claims"), F.col("insurance_revenue")).alias("loss_ratio"),
        "total_customers",
        (F.lit(1.0) - F.col("_churned") / n).alias("customer_retention_rate"),
        (F.col("_orders") / n).cast("double").alias("avg_orders_per_customer"),
        "regional_risk_exposure",
    )


def dax_measures(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The three exported measures, evaluated (optionally per ``by`` group).

    Loss ratio: insurance claims / insurance revenue, category compared
    ignoring case, 0 on a zero divisor.  Retention: 1 - distinct churned
    customers / distinct customers.  Budget variance %: (sum actual - sum
    budget) / sum budget, 0 on a zero divisor.  A ``by`` column that the
    measure itself filters on (category, churn flag) is overridden by that
    filter, so those terms are taken without it.
    """
    by = list(by)
    cid = F.col("customer_id")
    plain = fact.groupBy(*by).agg(
        F.count_distinct(cid).alias("_customers"),
        sum0(F.col("actual_amount")).alias("_actual"),
        sum0(F.col("budget_amount")).alias("_budget"),
    )
    loss_by = [c for c in by if c != "product_category"]
    loss = fact.groupBy(*loss_by).agg(*loss_ratio_parts(exact=False))
    churn_by = [c for c in by if c != "churn_flag"]
    churn = fact.where(F.col("churn_flag") == 1).groupBy(*churn_by).agg(F.count_distinct(cid).alias("_churned"))
    # With no grouping every part is one row; otherwise parts join on their keys.
    out = null_safe_join(plain, loss, loss_by, "left")
    if churn_by:
        out = null_safe_join(out, churn, churn_by, "left")
    else:
        out = out.crossJoin(fact.agg(F.count_distinct(F.when(F.col("churn_flag") == 1, cid)).alias("_churned")))
    return out.select(
        *by,
        ratio_or_zero(F.col("insurance_claims"), F.col("insurance_revenue")).alias("loss_ratio_measure"),
        (F.lit(1.0) - ratio_or_zero(F.coalesce(F.col("_churned"), F.lit(0)), F.col("_customers"))).alias("retention_rate_measure"),
        ratio_or_zero(F.col("_actual") - F.col("_budget"), F.col("_budget")).alias("budget_variance_pct_measure"),
    )
