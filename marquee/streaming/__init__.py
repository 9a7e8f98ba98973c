"""Structured Streaming jobs over the service answer logs and arriving title files."""
