"""Batch and streaming data lake jobs on PySpark: ingestion, layered models, CDC and data quality checks."""

__version__ = "0.1.0"
