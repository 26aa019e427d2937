"""Column expressions: time arithmetic, value checks and the wire format."""
