"""Customer engagement analytics on PySpark: feed ingestion, customer scoring and fan analysis."""

__version__ = "0.1.0"
