"""Daily aggregates per sensor and per site."""
