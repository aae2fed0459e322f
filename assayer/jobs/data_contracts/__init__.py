"""Enforce data contracts."""
