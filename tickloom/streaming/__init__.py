"""Structured Streaming jobs and utilities for running them on live or historical data."""
