"""Data quality checks for Structured Streaming, with exactly-once output across restarts."""
