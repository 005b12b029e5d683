"""Headed CSV transaction feeds: the raw feed and the cleaned feed read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finmart.functions.numbers import parse_amount_lenient
from finmart.functions.sql import ident, literal
from finmart.functions.text import NA_TOKENS, na_to_null
from finmart.schemas import AMOUNTS, CLEANED_SCHEMA, SALE_FILE_COLUMNS, TIMESTAMP_FORMAT

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "timeZone": "UTC",
}


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Column names of a headed CSV, from its first line."""
    return spark.read.options(**CSV_OPTIONS).csv(path).columns


def schema_of(spark: SparkSession, path: str, known: T.StructType) -> T.StructType:
    """The columns that a written CSV has, in its order, typed as in ``known`` (text otherwise)."""
    types = {f.name: f.dataType for f in known.fields}
    return T.StructType([T.StructField(n, types.get(n, T.StringType())) for n in read_header(spark, path)])


def read_feed_csv(
    spark: SparkSession,
    path: str,
    tokens: tuple[str, ...] = NA_TOKENS,
    order_column: str = "_row_id",
    line_breaks: bool = True,
) -> DataFrame:
    """Read a headed CSV feed as text by header name; NA tokens become NULL.

    Every column is text, untrimmed, except ``order_column`` (file order),
    which is read as a long.  A feed without it gets one: rows are numbered
    by file name, then position, with gaps.  The feed may be split into
    several files, each with its columns in its own order.  Without
    ``line_breaks`` inside cells, large files are split over several tasks.
    """
    names = read_header(spark, path)
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
    options = CSV_OPTIONS | {"header": "false", "emptyValue": "", "multiLine": str(line_breaks).lower()}
    rows = spark.read.options(**options).option("nullValue", None).schema(schema).csv(path)
    rows = rows.select(
        F.array(*schema.names).alias("cells"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
    )
    # One row for each piece of a file that a task reads: its first row, how many rows come before it, and where that row
    # holds each column's name.  Places are numbers, so Spark keeps only the least row and needn't sort whole files for it.
    places = [f"p{i}" for i in range(len(names))]
    heads = [F.min_by(F.expr(f"array_position(cells, {literal(n)})"), "at").alias(p) for n, p in zip(names, places, strict=True)]
    blocks = rows.groupBy("file", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"), *heads)
    in_order, in_file = Window.orderBy("file", "block"), Window.partitionBy("file").orderBy("block")
    blocks = blocks.select(
        "file",
        "block",
        "first",
        (F.sum("n").over(in_order) - F.col("n")).alias("before"),
        F.first(F.struct(*places)).over(in_file).alias("header"),
    )
    # as many rows as there are pieces, so the feed itself isn't shuffled
    body = rows.join(F.broadcast(blocks), ["file", "block"]).where("block > 0 OR at > first")
    cells = [F.expr(f"get(cells, CAST(header.{p} AS INT) - 1)").alias(n) for n, p in zip(names, places, strict=True)]
    if order_column not in names:
        cells.append(F.expr("before + at - first").alias(order_column))
    by_name = body.select(*cells)
    return by_name.select(
        *[na_to_null(n, tokens).alias(n) for n in names if n != order_column], F.col(ident(order_column)).cast("long").alias(order_column)
    )


def read_cleaned_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read stage one's cleaned CSV back, with the lenient amount rule.

    Empty text fields become NULL, as any CSV reader of the cleaned file sees
    them; amounts that fail to read become NULL instead of failing.
    """
    text_schema = T.StructType(
        [
            T.StructField(f.name, T.StringType() if f.name in AMOUNTS else f.dataType)
            for f in schema_of(spark, path, CLEANED_SCHEMA).fields
        ]
    )
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .schema(text_schema)
        .csv(path)
    )
    return df.withColumns({c: parse_amount_lenient(c) for c in AMOUNTS})


def read_exact_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV this library wrote, exactly: NULL stays NULL and '' stays ''.

    The writer puts NULL as an empty field and '' as a quoted empty field;
    reading with no NULL token and an empty value of '' keeps them apart.
    """
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .schema(schema)
        .csv(path)
    )


def read_sale_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a delivered file of sale lines: typed by header name, missing and empty text told apart."""
    return read_exact_csv(spark, path, schema_of(spark, path, T.StructType.fromDDL(SALE_FILE_COLUMNS)))
