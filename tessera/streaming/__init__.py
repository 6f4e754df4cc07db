"""Incremental (Structured Streaming) versions of the rating and n-gram jobs."""
