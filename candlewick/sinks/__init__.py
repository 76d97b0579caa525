"""Data sinks: database tables, partitioned directories and per-batch outputs."""
