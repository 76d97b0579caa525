"""Skew-tolerant DataFrame operators for ordered data."""
