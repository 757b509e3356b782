"""Payroll data processing on Apache Spark: loading, modelling, testing, auditing and analysis."""

__version__ = "0.1.0"
