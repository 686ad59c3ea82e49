"""End-to-end plans: the master feature table, the serving timeline, the stress-period rebuild."""
