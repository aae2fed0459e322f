"""Ingest raw feeds into typed, keyed tables."""
