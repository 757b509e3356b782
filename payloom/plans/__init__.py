"""Batch jobs that orchestrate sources, models and tests."""
