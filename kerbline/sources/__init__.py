"""Readers for landed files and stored datasets."""
