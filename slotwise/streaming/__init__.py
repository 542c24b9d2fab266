"""Structured Streaming versions of intake and reports."""
