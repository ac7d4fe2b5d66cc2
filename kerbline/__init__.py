"""Incremental medallion pipelines and table maintenance on plain Apache Spark and Parquet."""

__version__ = "0.1.0"
