"""Readers for raw logs, daily summary files, owner files, abuse lists and Parquet tables."""
