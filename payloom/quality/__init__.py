"""Declarative data quality checks, failure reports and column profiling."""
