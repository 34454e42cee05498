"""Readers for the study tables, and atomic writes that never expose partial results."""
