"""Streaming jobs: results independent of batching, and restarts without loss or duplicates."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from finmart.operators import cleaning, warehouse
from finmart.streaming import feed
from finmart.streaming import sales as sale_streams
from finmart.streaming.sinks import latest_totals
from tests.fixtures import GOLDEN_ROWS, feed_frame


def raw_with_arrival(spark, rows):
    df = feed_frame(spark, rows)
    return df.withColumns(
        {
            "source_file": F.concat(F.lit("inbound/batch-"), (F.col("_row_id") % 3).cast("string"), F.lit(".csv")),
            "received_at": F.timestamp_seconds(F.lit(1_700_000_000) + F.col("_row_id") * 60),
            "memo": F.lit(None).cast("string"),
        }
    )


def land(df, folder, pieces, order_col):
    """Write ``df`` as ``pieces`` parquet files in ``order_col`` order, one file per piece."""
    bounds = df.agg(F.min(order_col), F.max(order_col)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // pieces + 1
    for i in range(pieces):
        part = df.where((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step))
        part.coalesce(1).write.parquet(os.path.join(folder, f"piece={i:03d}"))


def test_ingest_equals_keep_first_for_any_split(spark, tmp_dir):
    # Made-up feed: the golden rows twice, the second copy as later replays.
    rows = [list(r) for r in GOLDEN_ROWS] + [list(r) for r in GOLDEN_ROWS]
    raw = raw_with_arrival(spark, rows)
    expected = sorted(
        tuple(r)
        for r in cleaning.keep_first(feed.normalize_stream(raw), ["transaction_id"], "_row_id").select(*feed.INGEST_COLUMNS).collect()
    )
    landing = os.path.join(tmp_dir, "landing")
    for i, r in enumerate(range(0, len(rows), 4)):
        raw.where((F.col("_row_id") >= r) & (F.col("_row_id") < r + 4)).coalesce(1).write.parquet(f"{landing}/{i:03d}")
    stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
    sink, ckpt = os.path.join(tmp_dir, "sink"), os.path.join(tmp_dir, "ckpt")
    feed.ingest(stream, sink, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in feed.accepted_rows(spark, sink).select(*feed.INGEST_COLUMNS).collect())
    assert got == expected
    # A second run over the same checkpoint adds nothing.
    feed.ingest(stream, sink, ckpt).awaitTermination()
    assert feed.accepted_rows(spark, sink).count() == len(expected)


def test_ingest_resumes_after_stop(spark, tmp_dir):
    rows = [list(r) for r in GOLDEN_ROWS] * 2
    raw = raw_with_arrival(spark, rows)
    landing = os.path.join(tmp_dir, "landing")
    sink, ckpt = os.path.join(tmp_dir, "sink"), os.path.join(tmp_dir, "ckpt")
    raw.where("_row_id < 8").coalesce(1).write.parquet(f"{landing}/000")
    stream = spark.readStream.schema(raw.schema).parquet(f"{landing}/*")
    feed.ingest(stream, sink, ckpt).awaitTermination()
    first = feed.accepted_rows(spark, sink).count()
    raw.where("_row_id >= 8").coalesce(1).write.parquet(f"{landing}/001")
    feed.ingest(stream, sink, ckpt).awaitTermination()
    # All later rows repeat ids seen in the first batch: nothing new is accepted.
    assert feed.accepted_rows(spark, sink).count() == first == 7


def test_ingest_and_totals_with_one_id_in_most_rows(spark, tmp_dir):
    # Made-up feed: one transaction sent again and again, between the others, in three files.
    hot = list(GOLDEN_ROWS[0])
    rows = [r for other in GOLDEN_ROWS for r in (hot, list(other), hot)]
    raw = raw_with_arrival(spark, rows)
    landing = os.path.join(tmp_dir, "landing")
    land(raw, landing, 3, "_row_id")
    stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
    sink, out = os.path.join(tmp_dir, "sink"), os.path.join(tmp_dir, "totals")
    feed.ingest(stream, sink, os.path.join(tmp_dir, "c1")).awaitTermination()
    first = cleaning.keep_first(feed.normalize_stream(raw), ["transaction_id"], "_row_id").select(*feed.INGEST_COLUMNS)
    assert sorted(map(tuple, feed.accepted_rows(spark, sink).collect())) == sorted(map(tuple, first.collect()))
    feed.claims_totals(stream, out, os.path.join(tmp_dir, "c2")).awaitTermination()
    totals = {tuple(r) for r in spark.read.parquet(latest_totals(spark, out)).collect()}
    assert totals == {tuple(r) for r in feed.sum_claims(first).collect()}


def test_monthly_net_sales_ignores_batching(spark, tmp_dir):
    # Made-up sale lines: on time, 46 days late, exactly 45 days, undated.
    d = dt.date(2024, 1, 10)
    rows = [
        (1, d, "10.00", dt.datetime(2024, 1, 11, 0, 0)),
        (2, d, "20.00", dt.datetime(2024, 2, 25, 0, 0)),
        (3, d, "5.00", dt.datetime(2024, 2, 24, 0, 0)),
        (4, None, "7.00", dt.datetime(2024, 1, 11)),
        (5, dt.date(2024, 3, 1), None, dt.datetime(2024, 3, 2)),
    ]
    df = spark.createDataFrame(rows, "sale_id long, sale_date date, net_sales string, loaded_at timestamp").withColumns(
        {"net_sales": F.col("net_sales").cast("decimal(18,2)"), "profit": F.col("net_sales").cast("decimal(18,2)")}
    )
    landing = os.path.join(tmp_dir, "landing")
    land(df, landing, 3, "sale_id")
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
    out = os.path.join(tmp_dir, "monthly")
    sale_streams.monthly_net_sales(stream, out, os.path.join(tmp_dir, "c1")).awaitTermination()
    got = {r.month: (r.n_rows, float(r.net_sales)) for r in spark.read.parquet(latest_totals(spark, out)).collect()}
    assert got == {"2024-01": (2, 15.0), "2024-03": (1, 0.0)}
    q = os.path.join(tmp_dir, "quarantine")
    sale_streams.late_sales_quarantine(stream, q, os.path.join(tmp_dir, "c2")).awaitTermination()
    refused = {(r.sale_id, r.reason, r.delay_days) for r in spark.read.parquet(q).collect()}
    assert refused == {(2, "late", 46), (4, "no_date", None)}


def test_stream_upsert_matches_batch_upsert(spark, tmp_dir):
    t0 = "2025-01-01 00:00:00"
    sales = spark.createDataFrame(
        [("Vault Prime", "Cards"), ("Atlas", None)], "product_name string, product_category string"
    )
    dim = warehouse.wh_dim_product(sales, t0)
    # Made-up changes, delivered out of order and with a repeat.
    def ts(h):
        return dt.datetime(2024, 5, 1, h)

    changes = spark.createDataFrame(
        [
            (1, "Vault Prime", "Loans", ts(3)),
            (2, "Vault Prime", "Savings", ts(1)),
            (3, "VAULT PRIME", "Cards", ts(2)),
            (4, "Atlas", None, ts(5)),
            (1, "Vault Prime", "Loans", ts(3)),
            (5, "Vault Prime", "Insurance", ts(3)),
        ],
        "change_id long, product_name string, product_category string, changed_at timestamp",
    )
    expected = {r.ProductName: r.ProductCategory for r in warehouse.product_upsert(dim, changes, "2025-02-01 00:00:00").collect()}
    landing = os.path.join(tmp_dir, "landing")
    for i, ids in enumerate([[5], [2, 3], [1], [4]]):
        changes.where(F.col("change_id").isin(ids)).coalesce(1).write.parquet(f"{landing}/{i:03d}")
    stream = spark.readStream.schema(changes.schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
    out = os.path.join(tmp_dir, "dim")
    sale_streams.product_upsert(stream, dim, out, os.path.join(tmp_dir, "ckpt")).awaitTermination()
    final = sale_streams.read_dimension(spark, out, dim).collect()
    assert {r.ProductName: r.ProductCategory for r in final} == expected == {
        "Vault Prime": "Insurance",
        "Atlas": None,
        "VAULT PRIME": "Cards",
    }
    keys = {r.ProductName: r.ProductKey for r in final}
    original = {r.ProductName: r.ProductKey for r in dim.collect()}
    assert keys["Vault Prime"] == original["Vault Prime"] and len(set(keys.values())) == 3
