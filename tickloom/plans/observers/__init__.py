"""Clock, latency and screen queries for the observers that poll the metric store."""
