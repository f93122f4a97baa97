"""Structured Streaming over export files as they land."""
