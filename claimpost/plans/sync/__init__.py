"""Extracts and guarded full refreshes of serving tables."""
