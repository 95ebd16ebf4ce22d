"""Structured Streaming versions of the daily increment."""
