"""Structured Streaming jobs over the live response feed."""
