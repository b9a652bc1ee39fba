"""Batch jobs that write their results to the given output paths."""
