"""Structured Streaming jobs fed by the change stream."""
