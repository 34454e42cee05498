"""Analytics and table maintenance for a pregnancy cohort screened for gestational diabetes."""

__version__ = "0.3.0"
