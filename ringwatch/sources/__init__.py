"""Data sources and sinks: fixed schemas, append-only tables, the result store and test data."""
