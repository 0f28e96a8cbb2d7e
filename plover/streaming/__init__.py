"""Structured Streaming jobs over a stream of posts."""
