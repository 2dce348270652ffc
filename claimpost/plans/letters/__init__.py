"""Pipelines that turn claims and requests into letter data, letters, documents and email."""
