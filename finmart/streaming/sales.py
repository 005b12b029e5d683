"""Streaming jobs over sale lines and product changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from finmart.functions.dates import utc_midnight_micros, whole_days
from finmart.operators.keys import assign_keys
from finmart.sources.publish import write_committed
from finmart.streaming.sinks import latest_totals, write_totals

LATE_AFTER_DAYS = 45


def is_late(late_after_days: int = LATE_AFTER_DAYS) -> Column:
    """Loaded more than N days after 00:00 UTC of the sale date."""
    limit = utc_midnight_micros(F.col("sale_date")) + F.lit(late_after_days * 86_400_000_000)
    return F.unix_micros(F.col("loaded_at")) > limit


def monthly_net_sales(sales_stream: DataFrame, out: str, checkpoint: str, late_after_days: int = LATE_AFTER_DAYS) -> StreamingQuery:
    """Monthly rows, net sales and profit over sale lines that are dated and on time.

    Lateness is a property of each row (load time against sale date), so the
    result does not depend on batching or arrival order; the per-month state
    is checkpointed and each micro-batch publishes the updated table.
    """
    counted = sales_stream.where(F.col("sale_date").isNotNull() & ~is_late(late_after_days))
    zero = F.lit(0).cast("decimal(28,2)")
    monthly = counted.groupBy(F.date_format("sale_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("net_sales"), zero).cast("decimal(28,2)").alias("net_sales"),
        F.coalesce(F.sum("profit"), zero).cast("decimal(28,2)").alias("profit"),
    )
    return (
        monthly.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, epoch: write_totals(df, out, epoch))
        .trigger(availableNow=True)
        .start()
    )


def late_sales_quarantine(sales_stream: DataFrame, sink: str, checkpoint: str, late_after_days: int = LATE_AFTER_DAYS) -> StreamingQuery:
    """Sale lines the monthly aggregate refuses, appended once each to their own table."""
    refused = sales_stream.where(F.col("sale_date").isNull() | is_late(late_after_days)).select(
        "sale_id",
        "sale_date",
        "loaded_at",
        whole_days(F.col("sale_date"), F.col("loaded_at")).cast("int").alias("delay_days"),
        F.when(F.col("sale_date").isNull(), F.lit("no_date")).otherwise(F.lit("late")).alias("reason"),
    )
    return (
        refused.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )


def apply_changes(spark, batch: DataFrame, epoch: int, out: str, initial: DataFrame) -> None:
    """Merge one micro-batch of product changes into the dimension snapshot.

    A change replaces a product's category only if it is newer (changed_at,
    then change_id) than the last change applied to that exact name, so late
    arrivals never undo newer ones; replays change nothing.  New names get
    keys after the current maximum.  The merged dimension is published as
    the snapshot of this epoch.
    """
    previous = latest_totals(spark, out)
    current = spark.read.parquet(previous) if previous else initial.withColumn("_applied", F.lit(None).cast("struct<changed_at:timestamp,change_id:bigint>"))
    latest = batch.groupBy("product_name").agg(
        F.max_by("product_category", F.struct("changed_at", "change_id")).alias("_cat"),
        F.max(F.struct("changed_at", "change_id")).alias("_at"),
    ).withColumnRenamed("product_name", "ProductName")
    merged = current.join(latest, "ProductName", "full_outer")
    ts = F.current_timestamp()
    newer = F.col("_at").isNotNull() & (F.col("_applied").isNull() | (F.col("_at") > F.col("_applied")))
    existing = merged.where(F.col("ProductKey").isNotNull()).select(
        "ProductKey",
        "ProductName",
        F.when(newer, F.col("_cat")).otherwise(F.col("ProductCategory")).alias("ProductCategory"),
        "CreatedDate",
        F.when(newer & ~F.col("ProductCategory").eqNullSafe(F.col("_cat")), ts).otherwise(F.col("ModifiedDate")).alias("ModifiedDate"),
        F.when(newer, F.col("_at")).otherwise(F.col("_applied")).alias("_applied"),
    )
    fresh = merged.where(F.col("ProductKey").isNull()).select(
        "ProductName", F.col("_cat").alias("ProductCategory"), F.col("_at").alias("_applied")
    )
    top = current.agg(F.coalesce(F.max("ProductKey"), F.lit(0)).alias("_top"))
    fresh = assign_keys(fresh.crossJoin(F.broadcast(top)), "ProductKey", ["ProductName"], start=F.col("_top"))
    fresh = fresh.select("ProductKey", "ProductName", "ProductCategory", ts.alias("CreatedDate"), ts.alias("ModifiedDate"), "_applied")
    result = existing.unionByName(fresh)
    write_committed(spark, out, "snapshots", f"{epoch:012d}", lambda p: result.write.parquet(p))


def product_upsert(changes_stream: DataFrame, initial: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep the product dimension current as category changes stream in, in any order."""
    spark = changes_stream.sparkSession
    return (
        changes_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, epoch: apply_changes(spark, df, epoch, out, initial))
        .trigger(availableNow=True)
        .start()
    )


def read_dimension(spark, out: str, initial: DataFrame) -> DataFrame:
    """The newest committed dimension snapshot (the initial one before any batch)."""
    path = latest_totals(spark, out)
    return spark.read.parquet(path).drop("_applied") if path else initial
