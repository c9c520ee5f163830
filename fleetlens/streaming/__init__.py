"""Structured Streaming jobs: incremental ingest, windowed means with late rows, and upserts.

Each job reads files as they arrive in a landing folder, records its progress
in a checkpoint folder, and handles every micro-batch with ``foreachBatch``.
Everything a batch writes is keyed by its batch id and written in overwrite
mode, so a batch replayed after a failure replaces its own output instead of
adding to it; together with the checkpoint this makes each job exactly-once.
"""
