"""Risk models for gestational diabetes."""
