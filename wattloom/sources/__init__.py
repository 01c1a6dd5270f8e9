"""Data sources and sinks: the device service, topics, tables and scratch storage."""
