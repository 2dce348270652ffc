"""Data quality checks that catch bad data before it reaches a letter."""
