"""Claims development, reserves and corrections on invented transactions, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from finmart.functions.dates import utc_date
from finmart.operators import cleaning, reports
from finmart.operators.warehouse import ts_literal
from finmart.plans import transactions
from tests.fixtures import golden_feed

# date, arrival, claim, revenue
CLAIMS = [
    ("2024-01-10", "2024-01-11", 100.0, 1000.0),
    ("2024-01-20", "2024-03-02", 50.0, 500.0),
    ("2024-02-05", "2024-02-05", 80.0, -900.0),
    ("2024-02-06", "2024-03-01", None, 1000.0),
    ("2024-03-09", "2024-02-28", 10.0, None),  # arrived before its date
    ("2024-01-15", "2024-04-30", 30.0, 100.0),
]


@pytest.fixture(scope="module")
def claims(spark):
    rows = [("Insurance", *r) for r in CLAIMS] + [("Loans", "2024-01-10", "2024-09-01", 999.0, 1.0)]
    frame = spark.createDataFrame(rows, "product_category string, date string, received_at string, claim_amount double, revenue double")
    return frame.withColumns({"date": F.to_date("date"), "received_at": F.to_timestamp("received_at")})


def test_claims_development(claims):
    found = {(r.origin_month, r.development_month): tuple(r)[2:] for r in reports.claims_development(claims).collect()}
    assert found == {
        ("2024-01", 0): (100, 1000, 0.1),
        ("2024-01", 1): (100, 1000, 0.1),
        ("2024-01", 2): (150, 1500, 0.1),
        ("2024-01", 3): (180, 1600, 0.1125),
        ("2024-02", 0): (80, -900, 0),
        ("2024-02", 1): (80, 100, 0.8),
        ("2024-02", 2): (80, 100, 0.8),
        ("2024-03", 0): (10, 0, 0),
        ("2024-03", 1): (10, 0, 0),
    }
    assert reports.claims_development(claims.limit(0)).count() == 0


def test_claims_reserves(claims):
    found = {r.origin_month: tuple(r)[1:] for r in reports.claims_reserves(claims, ts_literal("2024-04-01")).collect()}
    # month 0 to 1: (100 + 80) / (100 + 80); month 1 to 2: 150 / 100
    assert found == {"2024-01": (2, 150, 1, 0, 30), "2024-02": (1, 80, 1.5, 40, 0), "2024-03": (0, 10, 1.5, 5, 0)}


def test_last_development_equals_monthly_loss_ratio(spark, sf_small):
    last = {}
    for r in transactions.claims_development_triangle(spark, sf_small).orderBy("development_month").collect():
        last[r.origin_month] = (r.cumulative_claims, r.cumulative_revenue)
    monthly = {r.month_year: (r.insurance_claims, r.insurance_revenue) for r in transactions.loss_ratio_by_month(spark, sf_small).collect()}
    assert last == {m: pytest.approx(v) for m, v in monthly.items() if m in last}


def test_correction_impact(spark):
    found = {r.month_year: tuple(r)[1:] for r in reports.correction_impact(cleaning.clean_rows(golden_feed(spark))).collect()}
    # T1 was first delivered for January 2023 and last for December 2024, where T3 has the latest date filled in
    assert found["2023-01"] == (1, 0, 2000, 0, 1200, 0)
    assert found["2024-12"] == (1, 2, 1000, 10000, 300, 9300)
    assert sum(v[0] for v in found.values()) == sum(v[1] for v in found.values()) == 7


def test_utc_date_at_midnight(spark):
    moment = dt.datetime(2024, 6, 30, 23, 59, 59, tzinfo=dt.timezone.utc)
    assert spark.createDataFrame([(moment,)], "t timestamp").select(utc_date(F.col("t"))).first()[0] == dt.date(2024, 6, 30)
