"""Column expressions: local time and calendar, text messages, JSON payload checks."""
