"""Readers and writers for input tables, CSV deliveries, JSON run logs and stored results."""
