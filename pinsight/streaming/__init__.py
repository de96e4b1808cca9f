"""Structured Streaming pipelines and jobs over the post topic."""
