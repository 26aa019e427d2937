"""Main meters, balances and leak detection."""
