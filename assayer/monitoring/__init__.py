"""Data quality monitoring: run metrics, failure rates, scores, alerts and reports on stored issues."""
