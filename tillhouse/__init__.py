"""Retail sales analytics on Spark: from till messages to a data lake, warehouse, live metrics and reports."""

__version__ = "0.1.0"
