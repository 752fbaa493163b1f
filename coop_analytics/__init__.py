"""Cooperative analytics on Spark: settlement, productivity, rotation, loading,
change auditing, constraint checks and migration reconciliation for a farming
cooperative's tables, written as DataFrame jobs."""
