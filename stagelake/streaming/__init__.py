"""Structured Streaming jobs that keep tables and feeds up to date, even with arbitrarily late data."""
