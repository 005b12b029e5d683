"""Structured Streaming versions of the feed jobs.

Sources are file streams (new parquet files landing in a folder); state and
progress live in each query's checkpoint folder, so a stopped query resumes
where it left off.  Append outputs use Spark's file sink, which records
committed files in its own log and never duplicates them after a restart;
whole-table outputs (running totals, the product dimension) are written per
micro-batch into folders that are written once and marked when complete.
"""
