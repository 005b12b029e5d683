"""Integrity audits of the built warehouse: primary keys, foreign keys, column rules.

Parquet tables do not enforce keys or NOT NULL, so these batch checks stand
in for the declared constraints.  Each audit is a few aggregates (one per
table) and anti-joins; their small results are unioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.operators.warehouse import Warehouse
from finmart.schemas import DECIMAL_RANGE, FACT_FOREIGN_KEYS, MAX_LENGTH, NOT_NULL, WAREHOUSE_KEYS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def audit_primary_keys(wh: Warehouse) -> DataFrame:
    """Per table: rows, rows with a NULL key, and key values held by several rows."""
    tables = wh.tables()
    rows = []
    for name, key in WAREHOUSE_KEYS.items():
        per_key = tables[name].groupBy(F.col(key).alias("k")).count()
        rows.append(
            per_key.selectExpr(
                f"'{name}' AS table_name",
                f"'{key}' AS key_column",
                "coalesce(sum(count), 0L) AS n_rows",
                "coalesce(sum(count) FILTER (WHERE k IS NULL), 0L) AS n_missing_keys",
                "count_if(k IS NOT NULL AND count > 1) AS n_repeated_keys",
            )
        )
    return _union(rows)


def audit_foreign_keys(wh: Warehouse) -> DataFrame:
    """Per foreign key of the fact: rows with a NULL key and rows whose key has no parent.

    One pass over the fact counts the rows of each key value; only those counts meet the dimensions.
    """
    tables = wh.tables()
    keys = ", ".join(f"'{k}', {k}" for k in FACT_FOREIGN_KEYS)
    used = wh.fact_sales.selectExpr(f"stack({len(FACT_FOREIGN_KEYS)}, {keys}) AS (fk_column, k)").groupBy("fk_column", "k").agg(F.count(F.lit(1)).alias("n"))
    parents = _union([tables[d].select(F.lit(k).alias("fk_column"), F.col(k).alias("k")).distinct() for k, d in FACT_FOREIGN_KEYS.items()])
    matched = used.join(parents.withColumn("known", F.lit(True)), ["fk_column", "k"], "left")
    none = wh.fact_sales.sparkSession.createDataFrame([(k, None, 0, None) for k in FACT_FOREIGN_KEYS], "fk_column string, k int, n long, known boolean")
    return matched.select(none.columns).unionByName(none).groupBy("fk_column").agg(
        F.sum(F.when(F.col("k").isNull(), F.col("n")).otherwise(0)).alias("n_missing"),
        F.sum(F.when(F.col("k").isNotNull() & F.col("known").isNull(), F.col("n")).otherwise(0)).alias("n_orphans"),
    )


def column_tests(table: str) -> dict[tuple[str, str], str]:
    """For each declared (column, rule) of a table, an SQL condition that is true for values breaking it."""
    tests = {(c, "not_null"): f"{c} IS NULL" for c in NOT_NULL.get(table, ())}
    tests |= {(c, "max_length"): f"length({c}) > {n}" for c, n in MAX_LENGTH.get(table, {}).items()}
    return tests | {
        (c, "decimal_range"): f"{c} IS NOT NULL AND try_cast({c} AS DECIMAL({p},{s})) IS NULL"
        for c, (p, s) in DECIMAL_RANGE.get(table, {}).items()
    }


def audit_columns(wh: Warehouse) -> DataFrame:
    """Declared-rule violations per table, column and rule (only rules broken)."""
    rows = []
    for name, df in wh.tables().items():
        tests = column_tests(name)
        if tests:
            counts = df.selectExpr(*[f"count_if({test}) AS n{i}" for i, test in enumerate(tests.values())])
            listed = ", ".join(f"'{c}', '{rule}', n{i}" for i, (c, rule) in enumerate(tests))
            rows.append(counts.selectExpr(f"'{name}' AS table_name", f"stack({len(tests)}, {listed}) AS (column_name, rule, n_violations)"))
    return _union(rows).where("n_violations > 0")


def findings(wh: Warehouse) -> DataFrame:
    """Every rule that the three audits find broken: where, how often, and in how many rows of the table."""
    primary = audit_primary_keys(wh)
    sizes = primary.select("table_name", "n_rows")
    broken = _union(
        [
            primary.selectExpr("'primary_key' AS audit", "table_name", "key_column AS column_name", "stack(2, 'missing', n_missing_keys, 'repeated', n_repeated_keys) AS (rule, n_violations)"),
            audit_foreign_keys(wh).selectExpr("'foreign_key' AS audit", "'FactSales' AS table_name", "fk_column AS column_name", "stack(2, 'missing', n_missing, 'orphan', n_orphans) AS (rule, n_violations)"),
            audit_columns(wh).selectExpr("'column' AS audit", "table_name", "column_name", "rule", "n_violations"),
        ]
    )
    return broken.where("n_violations > 0").join(sizes, "table_name").select("audit", "table_name", "column_name", "rule", "n_violations", "n_rows")


def add_findings(found: DataFrame, earlier: DataFrame, n_sales: int) -> DataFrame:
    """Findings of a warehouse that sales were added to: ``found`` in its dimensions and the new sales, ``earlier`` before them.

    Rows of the fact and their keys stay as they are, and new sales are numbered
    after the others, so what is broken in the fact adds up, over ``n_sales`` rows in all.
    """
    both = found.unionByName(earlier.where("table_name = 'FactSales'").select(found.columns))
    return both.groupBy("audit", "table_name", "column_name", "rule").agg(
        F.sum("n_violations").alias("n_violations"),
        F.when(F.col("table_name") == "FactSales", F.lit(n_sales)).otherwise(F.max("n_rows")).cast("long").alias("n_rows"),
    )


def with_refusals(wh: Warehouse) -> dict[str, DataFrame]:
    """Every table with ``refused_for``: the columns for which a database with the declared rules refuses the row.

    A sale is also refused for each key whose dimension row is refused.
    """
    marked = {}
    for name, df in wh.tables().items():
        broken: dict[str, list[str]] = {}
        for (column, _), test in column_tests(name).items():
            broken.setdefault(column, []).append(f"({test})")
        causes = [f"CASE WHEN {' OR '.join(tests)} THEN '{column}' END" for column, tests in broken.items()]
        if name == "FactSales":
            for key, dimension in FACT_FOREIGN_KEYS.items():
                gone = marked[dimension].where("size(refused_for) > 0").select(key, F.lit(key).alias(f"_{key}"))
                df = df.join(gone, key, "left")
                causes.append(f"_{key}")
        found = df.withColumn("refused_for", F.expr(f"array_distinct(array_compact(array({', '.join(causes)})))"))
        marked[name] = found.drop(*[f"_{key}" for key in FACT_FOREIGN_KEYS])
    return marked
