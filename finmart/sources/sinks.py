"""Writers for the exports: headed CSV, the metrics JSON object, partitioned parquet."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.functions.sql import ident
from finmart.schemas import TIMESTAMP_FORMAT

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV; quotes doubled, spaces kept, NULL as an empty field, '' as \\"\\"."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def write_metrics_json(metrics: DataFrame, names: Mapping[str, str], formulas: Mapping[str, str], path: str) -> None:
    """One JSON object: each metric under its display name, then ``_dax_formulas``.

    ``metrics`` is a one-row frame; NULL metrics are kept as null.
    """
    fields = [F.col(c).alias(label) for c, label in names.items()]
    formula_struct = F.struct(*[F.lit(text).alias(label) for label, text in formulas.items()])
    doc = metrics.select(F.to_json(F.struct(*fields, formula_struct.alias("_dax_formulas")), {"ignoreNullFields": "false"}).alias("value"))
    # A single-row frame: one output file.
    doc.coalesce(1).write.mode("errorifexists").text(path)


def write_partitioned(df: DataFrame, path: str, by: list[str], spread: str) -> None:
    """Parquet folder partitioned by ``by``.

    Rows are range-partitioned on ``by`` plus ``spread`` first, so each task
    writes few partition folders and one big partition value is still
    split over several tasks (and files).
    """
    df.repartitionByRange(*by, spread).write.mode("errorifexists").partitionBy(*by).parquet(path)


def write_database_rows(df: DataFrame, path: str) -> None:
    """Text files for MySQL's ``LOAD DATA ... FIELDS TERMINATED BY ',' OPTIONALLY ENCLOSED BY '"' ESCAPED BY ''``.

    Text is quoted and everything else isn't, so a bare NULL is a missing
    value and ``""`` an empty text.  Times are UTC, true and false 1 and 0.
    There is no header: columns come in the table's order.
    """
    forms = {
        "string": """concat('"', replace({}, '"', '""'), '"')""",
        "boolean": "CAST(CAST({} AS INT) AS STRING)",
        "timestamp": "CAST(convert_timezone('UTC', {}) AS STRING)",
    }
    cells = [forms.get(kind, "CAST({} AS STRING)").format(ident(c)) for c, kind in df.dtypes]
    line = F.concat_ws(",", *[F.coalesce(F.expr(cell), F.lit("NULL")) for cell in cells])
    df.select(line.alias("value")).write.mode("errorifexists").text(path)
