"""Structured Streaming jobs: keyed upserts per micro-batch and upload routing."""
