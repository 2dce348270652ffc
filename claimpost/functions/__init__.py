"""Column expressions for keys, timestamps, coverage wording, letter templates and names."""
