"""Normalize insured names so that variants of the same name compare equal."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps accented uppercase letters in the Latin, Greek and Cyrillic blocks to their base letters.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, [*range(0x00C0, 0x0500), *range(0x1E00, 0x2000)])
    if letter.isupper() and len(unicodedata.normalize("NFD", letter)) > 1
}


def normalize_name(name: Column | str) -> Column:
    """Uppercase a name and sort its tokens, so that "Last, First" matches "First Last"."""
    return _join_words(
        F.sort_array(_words(F.replace(F.upper(name), F.lit(","), F.lit(" "))))
    )


def normalize_name_loose(name: Column | str) -> Column:
    """Like ``normalize_name``, but also strip accents and punctuation, which vary by system."""
    return _join_words(F.sort_array(_tokenize_loose(name)))


def normalize_name_first_last(name: Column | str) -> Column:
    """Like ``normalize_name_loose``, but put the tokens in "First Last" order.

    A typo in a first letter can reorder sorted tokens, but has an edit distance of 1 in this form.
    """
    return _join_words(
        _tokenize_loose(F.regexp_replace(name, r"\A([^,]*),([^,]*)\z", "$2 $1"))
    )


def _tokenize_loose(name: Column | str) -> Column:
    uppercased = F.upper(name)
    is_ascii = F.octet_length(name) == F.length(name)
    unaccented = F.translate(
        uppercased, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    normalized = F.when(is_ascii, uppercased).otherwise(unaccented)
    stripped = F.regexp_replace(normalized, r"[\p{M}'’.]", "")
    return _words(F.regexp_replace(stripped, r"[^\p{L}\p{N} ]", " "))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, " "), "")


def _join_words(words: Column) -> Column:
    return F.array_join(words, " ")
