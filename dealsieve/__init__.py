"""Startup screening on Spark: data preparation, model training and auditing, scoring and monitoring."""

__version__ = "0.1.0"
