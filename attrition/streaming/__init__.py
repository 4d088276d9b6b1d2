"""Structured Streaming jobs over the scoring request log.

Every job reads the log as a file stream, keeps a checkpoint below its
output folder and writes to a sink that is exactly-once across restarts:
Spark's file sink for append-only results, and batch-id keyed folders
(written once, skipped on replay) for ``foreachBatch`` steps.
"""
