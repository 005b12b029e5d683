"""Readers and writers: parquet tables, CSV feeds, CSV/JSON exports, published tables."""

from finmart.sources.tables import read_table

__all__ = ["read_table"]
