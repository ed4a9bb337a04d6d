"""Structured Streaming jobs built from the same operators as the batch
jobs, with checkpointed sources and idempotent sinks."""
