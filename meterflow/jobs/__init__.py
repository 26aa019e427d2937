"""Batch jobs that write tables. Each is safe to rerun or interrupt."""
