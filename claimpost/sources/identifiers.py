"""Validation for table names, which must be interpolated into SQL because they cannot be bound."""

import re

_IDENTIFIER_PATTERN = r'(?:[A-Za-z_]\w*|\[\w[\w ]*\]|"\w[\w ]*"|`\w[\w ]*`)'
_TABLE_NAME_RE = re.compile(
    rf"{_IDENTIFIER_PATTERN}(?:\.{_IDENTIFIER_PATTERN}){{0,2}}", re.ASCII
)


def validate_table_name(name: str) -> str:
    """Return ``name`` if it has one to three bare or quoted parts, else raise ``ValueError``."""
    if not _TABLE_NAME_RE.fullmatch(name):
        raise ValueError(f"not a valid table name: {name!r}")
    return name
