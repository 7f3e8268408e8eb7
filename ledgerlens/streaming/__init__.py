"""Structured Streaming jobs over the online shop's line feed."""
