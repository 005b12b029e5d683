"""Dashboard star and metrics on the golden fixture and on real tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from finmart.operators import cleaning, metrics, reports, star
from finmart.plans import transactions
from tests.fixtures import golden_feed


@pytest.fixture(scope="module")
def golden_star(spark):
    return star.star_schema(star.as_read_back(cleaning.clean_transactions(golden_feed(spark))))


def test_star_sizes(golden_star):
    assert golden_star.fact_transactions.count() == 7
    assert golden_star.dim_customers.count() == 6
    assert golden_star.dim_date.count() == 6
    assert golden_star.dim_products.count() == 5


def test_fan_out_join_rows(golden_star):
    joined = metrics.fact_customer_join(golden_star.fact_transactions, golden_star.dim_customers)
    assert joined.count() == 11


def test_regional_std(golden_star):
    got = {r.region: r.variance_stddev for r in metrics.regional_variance_stddev(golden_star.fact_transactions, golden_star.dim_customers).collect()}
    assert got["Gauteng"] == pytest.approx(356.779577, abs=1e-6)
    assert got["Limpopo"] == pytest.approx(176.776695, abs=1e-6)
    assert got["Western Cape"] == pytest.approx(1084.965466, abs=1e-6)


def test_golden_metrics(golden_star):
    m = metrics.dashboard_metrics(golden_star.fact_transactions, golden_star.dim_customers).first()
    expected = {
        "total_revenue": 17250,
        "total_cost": 3450,
        "total_profit": 13800,
        "total_budget": 8600,
        "total_actual_spend": 9350.5,
        "avg_budget_variance": 107.214286,
        "avg_budget_variance_pct": 0.350083,
        "loss_ratio": 0.1875,
        "total_customers": 4,
        "customer_retention_rate": 0.25,
        "avg_orders_per_customer": 3.5,
        "regional_risk_exposure": 539.507246,
    }
    for k, v in expected.items():
        assert m[k] == pytest.approx(v, abs=1e-6), k
    assert list(m.asDict()) == list(metrics.METRIC_NAMES)


def test_golden_measures(golden_star):
    d = metrics.dax_measures(golden_star.fact_transactions).first()
    assert d.loss_ratio_measure == pytest.approx(0.1875)
    assert d.retention_rate_measure == pytest.approx(0.5)
    assert d.budget_variance_pct_measure == pytest.approx(0.087267, abs=1e-6)


def test_empty_fact_metrics(spark, golden_star):
    fact = golden_star.fact_transactions.limit(0)
    dim = golden_star.dim_customers.limit(0)
    m = metrics.dashboard_metrics(fact, dim).first()
    assert m.total_revenue == 0 and m.loss_ratio == 0 and m.avg_orders_per_customer == 0
    assert m.total_customers == 1 and m.customer_retention_rate == 1
    assert m.avg_budget_variance is None and m.regional_risk_exposure is None


def test_dim_date_goldens(spark):
    fact = spark.createDataFrame(
        [(dt.date(2023, 1, 1),), (dt.date(2023, 7, 1),), (dt.date(2024, 2, 29),), (dt.date(2024, 12, 30),), (dt.date(2024, 12, 30),)],
        "date date",
    )
    got = {r.date: tuple(r)[1:] for r in star.dim_date(fact).collect()}
    assert got[dt.date(2023, 1, 1)] == (1, 1, 2023, 1, "2023-01")
    assert got[dt.date(2023, 7, 1)] == (1, 7, 2023, 3, "2023-07")
    assert got[dt.date(2024, 2, 29)] == (29, 2, 2024, 1, "2024-02")
    assert got[dt.date(2024, 12, 30)] == (30, 12, 2024, 4, "2024-12")


def test_dim_products_goldens(spark):
    fact = spark.createDataFrame([(c,) for c in ["Insurance", "Cards", "Savings", "Loans", "Investments", None, "loans"]], "product_category string")
    got = {r.product_category: r.product_type for r in star.dim_products(fact).collect()}
    assert got == {
        "Insurance": "Risk Products",
        "Loans": "Risk Products",
        "Cards": "Transactional Products",
        "Savings": "Transactional Products",
        "Investments": "Transactional Products",
        None: "Transactional Products",
        "loans": "Transactional Products",
    }


def test_pooled_std_equals_plain_join(spark, sf_small):
    s = transactions.transaction_star(spark, sf_small)
    pooled = {r.region: (r.n_rows, r.variance_stddev) for r in metrics.regional_variance_stddev(s.fact_transactions, s.dim_customers).collect()}
    joined = metrics.fact_customer_join(s.fact_transactions, s.dim_customers)
    plain = {
        r.region: (r.n, r.sd)
        for r in joined.where(F.col("region").isNotNull()).groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("variance").alias("sd")).collect()
    }
    assert pooled.keys() == plain.keys()
    for k in plain:
        assert pooled[k][0] == plain[k][0]
        if plain[k][1] is None:
            assert pooled[k][1] is None
        else:
            assert pooled[k][1] == pytest.approx(plain[k][1], rel=1e-9)


def test_a_busy_customer_is_joined_in_several_tasks(spark):
    who = F.when(F.col("id") < 400, "busy").when(F.col("id") < 403, F.lit(None)).otherwise(F.col("id").cast("string"))
    fact = spark.range(420).select(F.col("id").cast("string").alias("transaction_id"), who.alias("customer_id"))
    dim = fact.where("transaction_id <= 400 AND transaction_id % 20 = 0").select("customer_id", F.col("transaction_id").alias("region"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = metrics.fact_customer_join(fact, dim, rows_at_once=500).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    facts, combinations = fact.collect(), dim.collect()
    want = [(f.transaction_id, f.customer_id, d.region) for f in facts for d in combinations if f.customer_id == d.customer_id]
    assert sorted(map(repr, want)) == sorted(repr((r.transaction_id, r.customer_id, r.region)) for r in joined)
    assert len(want) > 8000 and max(Counter(r.task for r in joined).values()) < 4000


def test_regional_risk_by_year_equals_plain_join(spark, sf_small):
    s = transactions.transaction_star(spark, sf_small)
    got = {r.year: (r.n_regions, r.regional_risk_exposure) for r in reports.regional_risk_exposure_by_year(s.fact_transactions, s.dim_customers).collect()}
    joined = metrics.fact_customer_join(s.fact_transactions.withColumn("year", F.year("date")), s.dim_customers)
    per = joined.where(F.col("region").isNotNull()).groupBy("year", "region").agg(F.stddev_samp("variance").alias("sd"))
    plain = {r.year: (r.n, r.m) for r in per.groupBy("year").agg(F.count("sd").alias("n"), F.avg("sd").alias("m")).collect()}
    assert got.keys() == plain.keys()
    for y in plain:
        assert got[y][0] == plain[y][0]
        assert got[y][1] == pytest.approx(plain[y][1], rel=1e-9)
