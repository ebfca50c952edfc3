"""Batch jobs that write their results to a directory and are safe to rerun after a failure."""
