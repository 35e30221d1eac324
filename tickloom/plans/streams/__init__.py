"""Queries that replay historical data through streaming jobs."""
