"""Statistical models of lateness, delivery times, suppliers and warehouse volume."""
