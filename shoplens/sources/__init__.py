"""Readers of the raw tables, replay of recorded feeds, and keyed Parquet sinks."""
