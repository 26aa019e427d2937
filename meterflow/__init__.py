"""Building telemetry on Spark: from sensor messages to daily usage, leak metrics and a time series store."""

__version__ = "0.1.0"
