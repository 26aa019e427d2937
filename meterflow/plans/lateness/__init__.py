"""Classification and handling of late-arriving readings."""
