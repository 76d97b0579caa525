"""Analyses built on the indicators: feature tables, signals, rankings, backtests and audits.

Every function takes raw bars, which may contain duplicate or invalid rows, and returns a DataFrame.
"""
