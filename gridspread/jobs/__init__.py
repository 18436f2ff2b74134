"""Batch jobs that write to stored tables. Every job is safe to interrupt and rerun."""
