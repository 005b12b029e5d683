"""The two project stages as restartable jobs with exports.

Stage one cleans the raw feed and writes the cleaned CSV and its display
copy.  Stage two reads the finished cleaned CSV back, builds the dashboard
star and the twelve metrics, and writes four CSV tables and one JSON object.
Each stage writes folders that its input decides (``finmart.sources.publish``):
a stage that finished for the same input is skipped, so a restart resumes at
the unfinished stage and a finished run is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finmart.functions.numbers import format_amount
from finmart.functions.safe import sum0
from finmart.functions.sql import ident, literal
from finmart.operators import cleaning, metrics, star
from finmart.operators.joins import null_safe_join
from finmart.schemas import AMOUNTS, CLEANED_COLUMNS, CLEANED_SCHEMA, FEED_COLUMNS
from finmart.sources.csv_feed import CSV_OPTIONS, read_cleaned_csv, read_exact_csv, read_feed_csv, schema_of
from finmart.sources.publish import input_fingerprint, write_committed
from finmart.sources.sinks import write_csv, write_metrics_json, write_partitioned
from finmart.sources.versions import Version, add_version, find_version, read_version, write_load
from finmart.sources.workspace import materialize

#: The published cleaned feed and the rows that its last refresh added or changed.
FEED, FEED_CHANGES = "CleanedFeed", "FeedChanges"
#: Amounts closer than this count as equal.
SAME_AMOUNT = 0.0001
STAR_TABLES = ("fact_transactions", "dim_customers", "dim_date", "dim_products")

METRICS_SCHEMA = T.StructType(
    [
        T.StructField(label, T.LongType() if key == "total_customers" else T.DoubleType())
        for key, label in metrics.METRIC_NAMES.items()
    ]
)


def read_cleaned_text(spark: SparkSession, path: str) -> DataFrame:
    """The cleaned CSV exactly as written (typed, empty text kept as '')."""
    return read_exact_csv(spark, path, schema_of(spark, path, CLEANED_SCHEMA))


def display_rows(cleaned: DataFrame, group_sep: str = " ", decimal_sep: str = ",") -> DataFrame:
    """The cleaned rows with the five amounts as grouped text with a decimal comma."""
    return cleaned.withColumns({c: format_amount(c, group_sep, decimal_sep) for c in AMOUNTS})


def stage_one(spark: SparkSession, raw: DataFrame, root: str, key: str | None = None) -> dict[str, str]:
    """Clean ``raw`` and publish the cleaned CSV and the display CSV.

    The display copy is formatted from the written cleaned file, so both
    outputs hold the same rows and the cleaning runs once.
    """
    key = key or input_fingerprint(raw)

    def write_cleaned(folder: str) -> None:
        write_csv(cleaning.clean_transactions(raw), folder)

    cleaned_dir = write_committed(spark, root, "cleaned", key, write_cleaned)
    display_dir = write_committed(
        spark, root, "display", key, lambda p: write_csv(display_rows(read_cleaned_text(spark, cleaned_dir)), p)
    )
    return {"cleaned": cleaned_dir, "display": display_dir}


def stage_two_outputs(spark: SparkSession, cleaned_csv: str) -> tuple[star.Star, DataFrame]:
    """Star and one-row metrics over the cleaned CSV read back (lenient amounts)."""
    rows = read_cleaned_csv(spark, cleaned_csv)
    rows = materialize(star.as_read_back(rows), "stage-two-input")
    s = star.star_schema(rows)
    return s, metrics.dashboard_metrics(s.fact_transactions, s.dim_customers)


def stage_two(spark: SparkSession, cleaned_csv: str, root: str, key: str) -> dict[str, str]:
    """Publish the four star tables as CSV and the metrics JSON object.

    Everything is written into one attempt folder and committed together; a
    failure in any table leaves nothing published.
    """

    def write_all(folder: str) -> None:
        s, m = stage_two_outputs(spark, cleaned_csv)
        for name, df in zip(STAR_TABLES, s):
            write_csv(df, f"{folder}/{name}")
        write_metrics_json(m, metrics.METRIC_NAMES, metrics.DAX_FORMULAS, f"{folder}/metrics")

    folder = write_committed(spark, root, "star", key, write_all)
    return {**{name: f"{folder}/{name}" for name in STAR_TABLES}, "metrics": f"{folder}/metrics"}


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """The metrics JSON object back as one row with snake_case columns."""
    doc = spark.read.schema(METRICS_SCHEMA).json(path)
    return doc.select(*[F.col(f"`{label}`").alias(key) for key, label in metrics.METRIC_NAMES.items()])


def end_to_end(spark: SparkSession, raw: DataFrame, root: str) -> dict[str, str]:
    """Both stages; stage two reads only a committed stage-one output."""
    key = input_fingerprint(raw)
    first = stage_one(spark, raw, root, key)
    second = stage_two(spark, first["cleaned"], root, key)
    return {**first, **second}


def refresh_from_csv(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Both stages over plain headed CSV files; returns the cleaned rows that were written.

    The files need no row ids and may order their columns as they like: file
    name and position give the order.  All outputs go to folders under ``root``
    that the delivered rows decide, so a second run finds them in the same place.
    """
    feed = read_feed_csv(spark, path)
    # parsed once: the file is read by a single task where cells may hold line breaks
    outputs = end_to_end(spark, materialize(feed, "csv-feed"), root)
    return read_cleaned_text(spark, outputs["cleaned"]).select(*[c for c in CLEANED_COLUMNS if c in (*FEED_COLUMNS, "location")])


def output_counts(spark: SparkSession, outputs: dict[str, str]) -> DataFrame:
    """(output_name, n_rows) of every published output, read back from storage."""
    frames = []
    for name, path in outputs.items():
        if name == "metrics":
            df = spark.read.text(path)
        elif name in ("cleaned", "display") or name in STAR_TABLES:
            df = spark.read.options(**CSV_OPTIONS).csv(path)
        else:
            continue
        frames.append(df.agg(F.lit(name).alias("output_name"), F.count(F.lit(1)).alias("n_rows")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def publish_partitioned(spark: SparkSession, cleaned: DataFrame, root: str, key: str) -> str:
    """Publish cleaned rows partitioned by year and month of the (filled) date."""
    dated = cleaned.withColumns({"year": F.year("date"), "month": F.month("date")})
    return write_committed(spark, root, "cleaned_by_month", key, lambda p: write_partitioned(dated, p, ["year", "month"], "transaction_id"))


def partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per written (year, month) partition: rows and total revenue."""
    written = spark.read.parquet(folder)
    return written.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), sum0(F.col("revenue")).alias("total_revenue")
    )


def feed_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of a cleaned feed that an earlier state of it lacks (``change`` 'added') or shows differently ('changed').

    ``changed_columns`` lists the columns that differ.  Both states hold one
    row per transaction id; a missing id is one too.  Put in place of the
    rows with their ids, the listed rows turn the earlier state into the later one.
    """

    def differs(c: str) -> str:
        new, old = ident(c), f"_old.{ident(c)}"
        near = f" AND NOT coalesce(abs({new} - {old}) < {SAME_AMOUNT}, false)" if c in AMOUNTS else ""
        return f"CASE WHEN NOT {new} <=> {old}{near} THEN {literal(c)} END"

    columns = [c for c in after.columns if c != "transaction_id"]
    old = before.select("transaction_id", F.struct(*[ident(c) for c in columns]).alias("_old"))
    compared = null_safe_join(after, old, ["transaction_id"], "left").selectExpr(
        *map(ident, after.columns),
        "IF(_old IS NULL, 'added', 'changed') AS change",
        f"IF(_old IS NULL, NULL, concat_ws(',', {', '.join(map(differs, columns))})) AS changed_columns",
    )
    return compared.where("change = 'added' OR changed_columns <> ''")


def publish_feed(spark: SparkSession, raw: DataFrame, root: str) -> Version:
    """Clean all rows delivered so far and publish them, with what changed since the version before.

    New rows shift the medians and most frequent values that fill gaps, so
    rows published earlier can change too.  The feed and its changes switch
    together; rows that were published before change nothing.
    """
    name = input_fingerprint(raw)
    if done := find_version(spark, root, name):
        return done
    last = find_version(spark, root)
    loads = {FEED: write_load(cleaning.clean_transactions(raw), root, FEED)}
    now = spark.read.parquet(f"{root}/{FEED}/load={loads[FEED]}")
    before = read_version(spark, root, last, FEED) if last else now.limit(0)
    loads[FEED_CHANGES] = write_load(feed_changes(before, now), root, FEED_CHANGES)
    return add_version(spark, root, name, {table: {"whole": load} for table, load in loads.items()})
