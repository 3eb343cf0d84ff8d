"""Larder: cleaning, loading, search and recommendation for food-product catalogs on Spark."""

__version__ = "0.1.0"
