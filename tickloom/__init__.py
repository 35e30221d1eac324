"""Batch and streaming analytics for market trades on Apache Spark."""

__version__ = "0.1.0"
