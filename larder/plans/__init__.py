"""End-to-end jobs that chain operators from input to persisted output and produce reports."""
