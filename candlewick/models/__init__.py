"""Models over indicator patterns. Spark scans the rows; only small aggregates reach the driver."""
