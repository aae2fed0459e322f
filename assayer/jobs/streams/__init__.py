"""Streaming data quality jobs. Rerunning a job with the same workspace processes only new data."""
