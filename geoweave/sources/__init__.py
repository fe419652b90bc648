"""Readers for the raw inputs of the linkage jobs."""
