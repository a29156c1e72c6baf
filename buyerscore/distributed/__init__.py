"""Skew-resistant joins, medians and graph algorithms."""
