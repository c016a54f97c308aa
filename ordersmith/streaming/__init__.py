"""Structured Streaming versions of the order cleaning path."""
