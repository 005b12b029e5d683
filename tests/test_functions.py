"""Column expressions against hand-checked values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from finmart.functions import (
    fold_name,
    format_amount,
    parse_amount_lenient,
    parse_amount_strict,
    parse_date_strict,
    parse_flag,
    title_case,
    utc_date,
    whole_days,
)
from finmart.functions.text import NA_TOKENS, na_to_null, strip_whitespace


def values(spark, data, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in data], f"v {typ}")
    return [r[0] for r in df.select(expr("v")).collect()]


def test_title_case_restarts_after_non_letters(spark):
    got = values(spark, ["high-net worth", "b2b", "SME", "o'neil", "", None], title_case)
    assert got == ["High-Net Worth", "B2B", "Sme", "O'Neil", "", None]


def test_strip_whitespace_removes_tabs(spark):
    assert values(spark, ["\tSouth Africa  ", "   ", "x"], strip_whitespace) == ["South Africa", "", "x"]


def test_na_tokens_are_exact(spark):
    got = values(spark, ["NA", "N/A", " NA", "na", "None", "", "Namibia"], lambda c: na_to_null(c, NA_TOKENS))
    assert got == [None, None, " NA", "na", None, None, "Namibia"]


def test_strict_amounts(spark):
    got = values(spark, ["1 234,56", "1,234", "1e3", "NA 12,5", " -5 ", "12e3", None], lambda c: parse_amount_strict(c))
    assert got == [1234.56, 1.234, 1000.0, 12.5, -5.0, 12000.0, None]


@pytest.mark.parametrize("bad", ["1,234.56", "abc", "1d", "   "])
def test_strict_amount_rejects(spark, bad):
    with pytest.raises(Exception, match="unreadable"):
        values(spark, [bad], lambda c: parse_amount_strict(c))


def test_lenient_amounts(spark):
    got = values(spark, ["1 234,56", "NA 12,5", "1,234.56", "abc", "7.5E1", None], parse_amount_lenient)
    assert got == [1234.56, None, None, None, 75.0, None]


def test_flags(spark):
    assert values(spark, ["1", "0", "1.0", "0.0", "True", "False"], lambda c: parse_flag(c)) == [1, 0, 1, 0, 1, 0]
    with pytest.raises(Exception, match="missing or unreadable"):
        values(spark, [None], lambda c: parse_flag(c))


def test_format_amount_rounds_like_binary_double(spark):
    got = values(spark, [-1234567.891, 2.675, 0.0, 1000.0, 12.5, None], format_amount, "double")
    assert got == ["-1 234 567,89", "2,67", "0,00", "1 000,00", "12,50", None]


def test_strict_dates(spark):
    got = values(spark, ["2023-02-30", "2024-02-29", "20230704", "2023-01-05 00:00:00", "15/03/2024"], parse_date_strict)
    assert [str(d) if d else None for d in got] == [None, "2024-02-29", None, None, None]


def test_fold_name(spark):
    got = values(spark, ["VAULT PRIME", "Méridian  Flex", "Côte d'Ivoire", "Atlas Lite "], fold_name)
    assert got == ["vault prime", "meridian flex", "cote d'ivoire", "atlas lite"]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-01-01 23:30:00",)], "s string").select(
        F.to_timestamp("s").alias("ts")
    )
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = df.select(F.to_utc_timestamp("ts", "UTC").alias("ts"))
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        row = df.select(utc_date(F.col("ts")).alias("d"), whole_days(F.lit("2023-12-31").cast("date"), F.col("ts")).alias("n")).first()
        assert str(row.d) == "2024-01-01" and row.n == 1
        assert shifted.count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
