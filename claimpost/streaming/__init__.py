"""Structured Streaming jobs that keep letters and serving tables up to date."""
