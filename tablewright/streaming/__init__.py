"""Structured Streaming building blocks: file sources, restartable runs and idempotent sinks."""
