"""Readers for raw inputs: JSON, CSV, text, Parquet, JDBC, and staging.

Readers are lazy and take a declared schema wherever the caller has one;
inference costs an extra pass over the data and guesses types.
"""
