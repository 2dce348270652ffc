"""Intermediate steps of the letter datasets, for tracing how a letter's content was derived."""
