"""Cumulative, sliding-window and candle metrics over historical data."""
