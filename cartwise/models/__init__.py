"""Conversion and uplift models, trained and applied with Spark ML."""
