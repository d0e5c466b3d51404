"""Data quality checks for the source tables and the promise job's output."""
