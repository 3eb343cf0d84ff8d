"""Readers and writers for files, incoming CSV records and keyed tables."""
