"""Retail analytics on Spark: builds data marts, quality checks and reports from raw files and CDC feeds."""

__version__ = "0.1.0"
