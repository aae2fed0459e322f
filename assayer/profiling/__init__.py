"""Data profiling: column statistics, rule suggestions, key discovery and anomaly detection."""
