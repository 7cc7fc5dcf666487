"""Structured Streaming versions of the region report and the user profiles."""
