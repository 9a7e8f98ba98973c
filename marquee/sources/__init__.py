"""Readers and writers: Parquet input tables, CSV, JSON, ordered line files and models."""
