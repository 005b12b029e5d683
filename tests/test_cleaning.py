"""Stage one on the golden fixture, failure paths and invariance laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from finmart.operators import cleaning
from finmart.operators.stats import exact_medians, most_frequent
from tests.fixtures import feed_frame, golden_feed, GOLDEN_ROWS


def by_id(rows):
    return {r["transaction_id"]: r for r in rows}


def test_fill_values_use_all_rows_before_dedupe(spark):
    fills = cleaning.fill_values(cleaning.normalize_rows(golden_feed(spark))).first()
    assert fills.median_budget_amount == 1000
    assert fills.median_actual_amount == 1350
    assert fills.median_cost == 400
    assert fills.median_revenue == 2000
    assert fills.median_claim_amount == 0
    assert str(fills.latest_date) == "2024-12-30"
    assert (fills.mode_segment, fills.mode_country, fills.mode_product_category) == ("Retail", "South Africa", "Insurance")


def test_golden_cleaned_rows(spark):
    rows = by_id(cleaning.clean_transactions(golden_feed(spark)).collect())
    assert sorted(rows) == ["T1", "T2", "T3", "T4", "T5", "T6", "T7"]
    t1, t3, t4, t5, t7 = rows["T1"], rows["T3"], rows["T4"], rows["T5"], rows["T7"]
    assert (t1.region, t1.country, t1.product_category, t1.segment) == ("Western Cape", "South Africa", "Insurance", "Retail")
    assert str(t1.date) == "2023-01-15" and t1.customer_id == "C1"
    assert (t3.customer_id, str(t3.date), t3.cost) == ("ANONYMOUS", "2024-12-30", 400.0)
    assert (t4.budget_amount, t4.actual_amount, t4.segment) == (1000.0, 2500.5, "Retail")
    assert rows["T2"].cost == 600.0 and rows["T2"].revenue == 3000.0
    assert t5.region is None and t5.location is None and t5.product_category == "Insurance"
    assert t5.budget_amount == 500.0 and t5.revenue == 2000.0 and t5.claim_amount == 0.0
    assert rows["T6"].revenue == 5000.0
    assert t7.claim_amount == -20.0 and t7.location == "Limpopo, South Africa"
    assert all(r.country == "South Africa" for r in rows.values())


def test_cleaned_columns(spark):
    cleaned = cleaning.clean_transactions(golden_feed(spark))
    assert cleaned.columns[:17] == [
        "_row_id", "transaction_id", "date", "customer_id", "segment", "region", "country",
        "product_category", "budget_amount", "actual_amount", "cost", "revenue", "claim_flag",
        "claim_amount", "churn_flag", "orders_count", "location",
    ]


@pytest.mark.parametrize("column,bad", [("cost", "1,234.56"), ("revenue", "abc"), ("claim_flag", None), ("churn_flag", "yes")])
def test_bad_values_abort(spark, column, bad):
    rows = [list(r) for r in GOLDEN_ROWS]
    idx = ["transaction_id", "date", "customer_id", "segment", "region", "country", "product_category",
           "budget_amount", "actual_amount", "cost", "revenue", "claim_flag", "claim_amount", "churn_flag",
           "orders_count"].index(column)
    rows[4][idx] = bad  # the row later dropped as a repeated id still aborts the job
    with pytest.raises(Exception):
        cleaning.clean_transactions(feed_frame(spark, rows)).select("transaction_id").collect()


def test_keep_first_null_ids_form_one_group(spark):
    df = spark.createDataFrame([(0, None, "a"), (1, None, "b"), (2, "x", "c"), (3, "x", "d")], "_row_id long, transaction_id string, v string")
    kept = {(r.transaction_id, r.v) for r in cleaning.keep_first(df, ["transaction_id"], "_row_id").collect()}
    assert kept == {(None, "a"), ("x", "c")}


def test_cleaning_ignores_partitioning(spark):
    feed = golden_feed(spark)
    a = sorted(map(tuple, cleaning.clean_transactions(feed).collect()))
    b = sorted(map(tuple, cleaning.clean_transactions(feed.repartition(5).sortWithinPartitions(F.rand(7))).collect()))
    assert a == b


def test_exact_median_even_and_empty(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (10.0, None), (None, None)], "a double, b double")
    row = exact_medians(df, ["a", "b"]).first()
    assert row.median_a == 2.5 and row.median_b is None


def test_exact_median_matches_sort(spark):
    import random

    rnd = random.Random(3)
    vals = [float(rnd.randint(-50, 50)) for _ in range(2001)] + [7.0] * 500
    df = spark.createDataFrame([(v,) for v in vals], "a double").repartition(7)
    s = sorted(vals)
    n = len(s)
    expected = (s[(n - 1) // 2] + s[n // 2]) / 2
    assert exact_medians(df, ["a"]).first().median_a == expected
    # few values ranked at once: the span around the middle is narrowed first
    assert exact_medians(df, ["a"], accuracy=100, ranked_at_once=20).first().median_a == expected
    spread = spark.range(5000).selectExpr("cast(id * id as double) AS a", "cast(id % 2 as double) AS b")
    row = exact_medians(spread, ["a", "b"], accuracy=100, ranked_at_once=20).first()
    assert (row.median_a, row.median_b) == ((2499**2 + 2500**2) / 2, 0.5)


def test_mode_ties_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("",), (None,)], "c string")
    assert most_frequent(df, ["c"]).first().mode_c == "a"
