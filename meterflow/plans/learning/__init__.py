"""Machine learning models trained on telemetry."""
