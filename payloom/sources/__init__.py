"""Readers and writers for Parquet tables, CSV datasets, inbound files and persisted job state."""
