"""Data I/O: schema definitions, feed parsers and Parquet tables."""
