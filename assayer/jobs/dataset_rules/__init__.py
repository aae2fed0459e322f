"""Dataset-level rules that depend on other rows or other tables."""
