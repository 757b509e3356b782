"""Incremental table updates from daily loads, and reports on the resulting changes."""
