"""Track data quality over time from run metrics and stored issues."""
