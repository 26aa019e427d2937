"""Sensor health checks and cleaned temperature series."""
