"""Warehouse jobs and reports, each a DataFrame plan."""
