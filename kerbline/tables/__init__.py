"""Parquet tables: validated writes, row-level updates, versioning and maintenance."""
