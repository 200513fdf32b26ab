"""Data sources and sinks: input tables, stored tables, databases and scratch storage."""
