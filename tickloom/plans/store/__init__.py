"""Queries that populate and read the metric store."""
