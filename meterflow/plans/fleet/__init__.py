"""Supply network analysis and fleet-wide estimates."""
