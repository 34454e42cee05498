"""Data quality checks and statistics for the study tables."""
