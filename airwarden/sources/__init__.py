"""Data sources and sinks: topics, tables, rule files and shared storage."""
