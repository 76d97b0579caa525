"""Indicator formulas, the catalogue that selects them, and enrichment."""
