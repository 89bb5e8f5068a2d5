"""Structured Streaming jobs: a growth map kept current and running facet counts."""
