"""Energy and water usage over time and across buildings."""
