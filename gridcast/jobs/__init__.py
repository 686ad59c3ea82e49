"""Runnable jobs over a folder of landing tables, each taking (spark, folder), and SQL statements of their results."""
