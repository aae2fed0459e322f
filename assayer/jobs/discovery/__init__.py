"""Profile tables, and discover rules and keys from their data."""
