"""Readers for the three sales channels and the output sinks."""
