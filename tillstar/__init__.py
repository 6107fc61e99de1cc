"""Retail analytics on Spark: build a star schema and analyses from raw invoice lines."""

__version__ = "0.1.0"
