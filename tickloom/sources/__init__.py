"""Data sources and sinks: input tables, topics, stored tables and metric stores."""
