"""Column expressions for time, numbers, JSON and price aggregates. All run in the JVM, without Python UDFs."""
