"""Train anomaly models and score rows with them."""
