"""Marketplace analytics on Spark: from CSV extracts to warehouse marts, reports, streams and models."""

__version__ = "0.1.0"
