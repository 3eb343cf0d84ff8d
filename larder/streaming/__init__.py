"""Structured Streaming jobs over the product feed, lookups and recipe requests."""
