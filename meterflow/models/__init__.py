"""Models trained on the telemetry.

Each model first aggregates the readings to one row per site or device and hour, slot or day. The row count per
site or device is then bounded by the time range, so window functions and exact medians are safe.
"""
