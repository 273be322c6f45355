"""Batch jobs that write their results. Each is safe to interrupt at any point and rerun."""
