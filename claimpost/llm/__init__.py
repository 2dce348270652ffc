"""Operators that prepare a text corpus for training language models.

They take DataFrames with the columns ``doc_id`` and ``text`` and ignore all others. The rest of the
library does not depend on this package.
"""
