"""Key normalization for claim numbers, policy numbers, VINs and codes.

Claim systems ignore case and trailing spaces in keys, and their data relies on it. Spark compares
strings exactly, so these expressions normalize every such join key and grouping key.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

VIN_LENGTH = 17


def normalize_key(text: Column | str, *, case_sensitive: bool = False) -> Column:
    """Trim trailing spaces and uppercase unless ``case_sensitive``. Other whitespace is kept."""
    trimmed = F.rtrim(text)
    return trimmed if case_sensitive else F.upper(trimmed)


def normalize_key_or_null(text: Column | str) -> Column:
    """Normalize a key, converting blanks to null so they never match."""
    return F.nullif(normalize_key(text), F.lit(""))


def normalize_vin(text: Column | str) -> Column:
    """Normalize a VIN, returning null if its length is wrong (e.g. truncated or ``UNKNOWN``)."""
    vin = normalize_key(text)
    return F.when(F.length(vin) == VIN_LENGTH, vin)


def matches_code(
    text: Column | str, code: str, *, case_sensitive: bool = False
) -> Column:
    """Check whether the normalized text equals the uppercase ``code``. Null input returns null."""
    return normalize_key(text, case_sensitive=case_sensitive) == code
