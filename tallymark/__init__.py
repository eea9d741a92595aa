"""Data quality, cross-system reconciliation and sales analytics on Spark."""

__version__ = "0.1.0"
