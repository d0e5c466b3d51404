"""Operational reports on late deliveries."""
