"""Whole jobs and report queries, each taking (spark, data folder)."""
