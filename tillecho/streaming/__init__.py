"""Structured Streaming jobs: checkpointed, restartable, and idempotent when a batch is replayed."""
