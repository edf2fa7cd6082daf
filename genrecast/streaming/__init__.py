"""Structured Streaming jobs: request scoring and incremental catalogue scoring."""
