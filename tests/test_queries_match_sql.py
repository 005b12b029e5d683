"""Queries against independent SQL statements, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
import pytest

from finmart.plans import sales, sales_sql, streams, transactions, transactions_sql

TABLES = ("raw_transactions", "sale_records", "product_changes", "discount_bands", "country_ref", "segment_ref")
STATEMENTS = {
    name.removesuffix("_SQL").lower(): text
    for module in (transactions_sql, sales_sql)
    for name, text in vars(module).items()
    if name.endswith("_SQL")
}
QUERIES = {
    name: getattr(module, name) for name in STATEMENTS for module in (transactions, sales, streams) if hasattr(module, name)
}


def comparable(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(float(f"{v:.10g}"), 6)  # sums of doubles depend on their order
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return tuple(v) if isinstance(v, list) else v


def in_order(rows):
    return sorted((tuple(map(comparable, r)) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf_small):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_small}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, duck, sf_small, name):
    cur = duck.execute(STATEMENTS[name])
    columns = [c[0] for c in cur.description]
    assert in_order(QUERIES[name](spark, sf_small).select(*columns).collect()) == in_order(cur.fetchall())
