"""Readers for the landing tables (Parquet exports or raw CSV files)."""

from churnwise.sources.landing import Landing, read_landing, read_table
from churnwise.sources.raw import read_raw_csv, type_raw

__all__ = ["Landing", "read_landing", "read_table", "read_raw_csv", "type_raw"]
