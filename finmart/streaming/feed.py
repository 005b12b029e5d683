"""Streaming jobs over the transaction feed: ingest with dedupe, totals, quality counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from finmart.functions.dates import parse_date_strict
from finmart.functions.safe import sum0
from finmart.functions.sql import ident, in_list
from finmart.functions.text import NA_TOKENS, is_missing
from finmart.operators.cleaning import map_na_tokens, row_rules
from finmart.schemas import ABSOLUTE_AMOUNTS, AMOUNTS
from finmart.sources.publish import committed_folders, write_committed
from finmart.streaming.sinks import latest_totals, write_totals

INGEST_COLUMNS = (
    "_row_id", "transaction_id", "date", "customer_id", "segment", "region", "country", "product_category",
    "budget_amount", "actual_amount", "cost", "revenue", "claim_flag", "claim_amount", "churn_flag",
    "orders_count", "location", "received_at",
)


def normalize_stream(raw: DataFrame, tokens: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """Row-level rules of stage one on a stream; no statistics, so gaps stay NULL.

    Amounts are made absolute (claim_amount keeps its sign); an unreadable
    amount or a missing flag fails the query.
    """
    mapped = map_na_tokens(raw, tokens)
    rules = row_rules(mapped.columns)
    rules["_bad"] = F.lit(False)
    rows = mapped.select(*[e.alias(n) for n, e in rules.items()]).drop("_bad")
    rows = rows.withColumns({c: F.abs(F.col(c)) for c in ABSOLUTE_AMOUNTS})
    rows = rows.withColumn("location", F.concat(F.col("region"), F.lit(", "), F.col("country")))
    return rows.select(*INGEST_COLUMNS)


def first_per_id(rows: DataFrame) -> DataFrame:
    """Each transaction_id's first row, given out in the batch that first holds the id.

    The stream arrives in _row_id order, so that batch holds the lowest
    _row_id.  The state is one row for each id.  Rows are reduced before the
    shuffle, however many an id has.  An id that comes again is given out again
    by the aggregation, with the time of its first batch: the filter drops it.
    """
    now = F.current_timestamp()  # the same in all of a batch, also when the batch is repeated after a stop
    timed = rows.withColumn("_accepted_at", now)
    first = F.min_by(F.struct(*timed.columns), "_row_id").alias("first")
    found = timed.groupBy("transaction_id").agg(first).select("first.*")
    return found.where(F.col("_accepted_at") == now).select(rows.columns)


def ingest(raw_stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Start the ingest: normalized, deduplicated rows, one committed folder for each batch.

    Runs until the available input is processed.  A batch that is repeated
    after a stop finds its folder, so no row is lost or doubled.  Read the rows
    with ``accepted_rows``.
    """
    accepted = first_per_id(normalize_stream(raw_stream))

    def write(batch: DataFrame, epoch: int) -> None:
        write_committed(batch.sparkSession, sink, "accepted", f"{epoch:012d}", lambda p: batch.write.parquet(p))

    return _start(accepted, "update", checkpoint, write)


def accepted_rows(spark: SparkSession, sink: str) -> DataFrame | None:
    """All rows that the ingest accepted, or None before its first batch."""
    folders = committed_folders(spark, sink, "accepted")
    return spark.read.parquet(*folders) if folders else None


def sum_claims(rows: DataFrame) -> DataFrame:
    """Rows, claims and revenue of each product category."""
    return rows.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("claim_flag") == 1).alias("n_claims"),
        sum0(F.col("claim_amount")).alias("total_claims"),
        sum0(F.col("revenue")).alias("total_revenue"),
    )


def claims_totals(raw_stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Running claim and revenue totals per category over the first row of each transaction_id.

    Each batch adds its newly accepted rows to the totals of the batch before
    and publishes the result as a committed snapshot.
    """

    def add(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession

        def write(path: str) -> None:
            totals, before = sum_claims(batch), latest_totals(spark, out)
            if before:
                both = totals.unionByName(spark.read.parquet(before))
                totals = both.groupBy("product_category").agg(*[F.sum(c).alias(c) for c in totals.columns[1:]])
            totals.write.parquet(path)

        write_committed(spark, out, "snapshots", f"{epoch:012d}", write)

    return _start(first_per_id(normalize_stream(raw_stream)), "update", checkpoint, add)


def _start(rows: DataFrame, mode: str, checkpoint: str, write: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Hand each batch to ``write`` until the available input is processed."""
    writer = rows.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return writer.foreachBatch(write).trigger(availableNow=True).start()


def feed_quality_counts(raw_stream: DataFrame, out: str, checkpoint: str, tokens: tuple[str, ...] = NA_TOKENS) -> StreamingQuery:
    """Per delivered file: rows, missing customers, bad dates, rows missing an amount, arrival span."""
    missing_amount = " OR ".join(f"({ident(c)} IS NULL OR {ident(c)} IN {in_list(tokens)})" for c in AMOUNTS)
    counts = raw_stream.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_missing("customer_id", tokens)).alias("n_missing_customer"),
        F.count_if(parse_date_strict("date").isNull()).alias("n_bad_date"),
        F.expr(f"count_if({missing_amount}) AS n_missing_amount"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return _start(counts, "complete", checkpoint, lambda df, epoch: write_totals(df, out, epoch))


def file_stream(spark: SparkSession, folder: str, schema: StructType, pattern: str | None = None, max_files: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream (optionally only names matching ``pattern``)."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)

