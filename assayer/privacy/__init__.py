"""Detect and redact personally identifiable information (PII) in free text."""
