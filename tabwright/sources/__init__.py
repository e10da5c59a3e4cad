"""Readers and writers: table schemas, CSV and JSON files, checksums and output folders."""
