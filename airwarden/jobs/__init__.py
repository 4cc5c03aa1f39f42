"""Batch jobs that write to topics and tables."""
