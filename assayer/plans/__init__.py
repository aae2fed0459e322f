"""Define and validate rules, apply them to DataFrames, and read the results."""
