"""End-to-end workflows that read, check or profile, and write one or more tables."""
