"""Batch jobs of the post pipeline, one module per input table, each with its reference SQL."""
