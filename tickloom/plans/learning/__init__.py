"""Probabilistic sketches and machine learning models."""
