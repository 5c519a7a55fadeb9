"""Structured Streaming jobs: file-source streams with checkpoints, exactly-once
file sinks and foreachBatch sinks keyed by batch id (idempotent on replay)."""
