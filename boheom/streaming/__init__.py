"""Structured Streaming jobs: loading pages as they land, live quality counts."""
