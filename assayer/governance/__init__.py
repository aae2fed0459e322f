"""Manage rules and schemas over time: environments, data contracts, history, promotion, testing and drift."""
