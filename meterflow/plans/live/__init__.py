"""Queries that run the streaming jobs on replayed input tables."""
