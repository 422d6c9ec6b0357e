"""Structured Streaming versions of the loading and counting jobs."""
