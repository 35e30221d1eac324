"""Ingestion of raw frames into the trade topic and archive."""
