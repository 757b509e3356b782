"""Structured Streaming jobs that process load files as they arrive in a directory."""
