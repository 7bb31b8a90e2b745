"""Structured Streaming jobs: continuous ingest, running counts and serving.

Streams read Parquet files as they land in a folder.  Outputs that need more
than an append-only file sink are written with ``foreachBatch`` into
``<table>/batch_id=<n>`` folders: a micro-batch replayed after a failure
overwrites its own folder, so every batch lands exactly once.
"""
