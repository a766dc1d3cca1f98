"""Structured Streaming jobs over arriving prediction requests."""
