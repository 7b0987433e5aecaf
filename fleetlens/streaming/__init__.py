"""Structured Streaming jobs over the landed order feed."""
