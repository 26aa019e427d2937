"""Data sources and sinks: input tables, live feeds, output tables and the series store."""
