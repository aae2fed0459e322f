"""Detect, quarantine and remove personally identifiable information (PII)."""
