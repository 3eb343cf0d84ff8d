"""Exact, load-balanced joins, rankings and searches for large, skewed tables."""
