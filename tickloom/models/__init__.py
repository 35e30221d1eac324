"""Models trained on trade history."""
