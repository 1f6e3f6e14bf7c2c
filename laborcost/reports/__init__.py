"""Exact, read-only reports on hours, payroll, cost, data quality and pending changes."""
