"""Reusable DataFrame operators: time-series regularisation, grid anomalies, signals and ledgers, metrics, splits, retrieval."""
