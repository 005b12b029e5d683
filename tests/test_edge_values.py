"""Odd but valid values: signed years, tiny and huge amounts, other scripts, small groups, gap months, folder tables."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from finmart.functions.dates import parse_date_strict
from finmart.functions.safe import money_sum
from finmart.functions.text import fold_name
from finmart.plans import streams


def test_only_four_digit_years_are_dates(spark):
    texts = ["2023-01-05", "+12023-01-05", "-2023-01-05", "12023-01-05", "2023-02-30", "2023-1-5", "2023-01-05 00:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "date string")
    found = [r[0] for r in df.select(parse_date_strict("date")).collect()]
    assert found == [datetime.date(2023, 1, 5)] + [None] * 7


def test_tiny_and_huge_amounts_add_up(spark):
    df = spark.createDataFrame([(4e-7, 1e33)] * 3, "tiny double, huge double")
    tiny, huge = df.agg(money_sum(F.col("tiny")), money_sum(F.col("huge"))).first()
    assert tiny == pytest.approx(1.2e-6) and huge == pytest.approx(3e33)


def test_accents_of_all_scripts_are_folded(spark):
    pairs = [("Ёлка", "елка"), ("Άλφα", "αλφα"), ("Méridian  Flex ", "meridian flex")]
    df = spark.createDataFrame(pairs, "name string, want string")
    assert all(r[0] == r[1] for r in df.select(fold_name("name"), "want").collect())


def test_streams_read_folder_tables(spark, sf_small, tmp_dir):
    for name in ("sale_records", "product_changes"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(f"{tmp_dir}/{name}.parquet")
    order = "sale_id"
    one, many = (streams.stream_late_sales_quarantine(spark, d).orderBy(order).collect() for d in (sf_small, tmp_dir))
    assert one == many and one
    names = ["ProductName", "ProductCategory"]
    one, many = ({tuple(r) for r in streams.stream_product_upsert(spark, d).select(names).collect()} for d in (sf_small, tmp_dir))
    assert one == many
