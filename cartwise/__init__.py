"""Clickstream conversion analytics on Spark: from e-commerce click logs to targeting decisions."""

__version__ = "0.1.0"
