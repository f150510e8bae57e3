"""Structured Streaming jobs that update tables incrementally, matching the batch jobs' results."""
