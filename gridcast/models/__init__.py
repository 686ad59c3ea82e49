"""The day-ahead price forecaster (Spark ML pipeline)."""
