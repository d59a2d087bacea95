"""Structured Streaming jobs: the log index and the current-report table.

Both write through ``foreachBatch`` into Parquet tables whose updates are
idempotent per micro-batch, so a batch replayed after a failure (Spark
re-runs the last uncommitted batch from the checkpoint) changes nothing.
"""
