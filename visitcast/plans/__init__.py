"""Composed jobs and reports: the warehouse refresh, the daily loads,
recovery, backfill, dashboard reports and statistics."""
