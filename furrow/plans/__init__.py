"""Batch jobs: each reads from input locations, writes to output locations and returns its result."""
