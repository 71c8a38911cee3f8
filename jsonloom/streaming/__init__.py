"""Structured Streaming versions of the landing-to-table steps."""
