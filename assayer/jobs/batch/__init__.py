"""Batch validation jobs that write output, quarantine and metrics tables."""
