"""Structured Streaming jobs of the tumbling and sliding profiles."""
