"""Structured Streaming jobs.

Input data can arrive arbitrarily late and may be heavily skewed towards one ticker. A watermark
would drop late rows, and without one the state store would grow unbounded, with each key handled
by a single task. These jobs therefore keep their state in Parquet and process each micro-batch
with the batch operators.
"""
