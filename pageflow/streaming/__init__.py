"""Structured Streaming over a landing folder of dump files."""
