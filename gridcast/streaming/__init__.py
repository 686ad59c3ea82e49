"""Structured Streaming jobs: landing, upsert, hourly snapshot, grid anomalies, trade alerts."""
