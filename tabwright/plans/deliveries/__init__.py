"""Validation, ingestion and incremental loading of delivered files."""
