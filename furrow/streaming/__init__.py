"""Structured Streaming jobs. Each job checkpoints its progress and can be restarted."""
