"""Market analytics over the trade archive."""
