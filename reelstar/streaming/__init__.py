"""Structured Streaming versions of the rental figures."""
