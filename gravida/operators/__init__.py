"""Multi-step DataFrame operators designed for large, skewed data."""
