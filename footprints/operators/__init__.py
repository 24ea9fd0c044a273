"""Joins, lookups, aggregations and reports."""
