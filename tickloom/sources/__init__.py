"""Data sources and sinks: tables, topics and scratch storage."""
