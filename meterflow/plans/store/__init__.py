"""Queries that build, merge, audit and export the series store."""
