"""Structured Streaming jobs: triggered, checkpointed, replay-safe incremental processing."""
