"""Readers and writers: input tables, serving tables, databases, email and scratch storage."""
