"""Structured Streaming versions of the consolidation and its reports."""
