"""Readers for input tables, landing folders and remote dumps."""
