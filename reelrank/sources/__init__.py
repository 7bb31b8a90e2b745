"""Readers and writers at the edges: Parquet tables, CSV text, uploads, forms, JSON."""
