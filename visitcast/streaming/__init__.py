"""Structured Streaming loads of the two feeds."""
