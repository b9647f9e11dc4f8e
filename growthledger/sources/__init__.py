"""Readers and writers: Parquet, CSV and JDBC inputs, published tables and scratch space."""
