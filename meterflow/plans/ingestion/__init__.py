"""Publishing, scanning, decoding and validating wire-format messages."""
