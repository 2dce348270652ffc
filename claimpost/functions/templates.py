"""Render templates with ``{name}`` placeholders as column expressions."""

import re
from collections.abc import Callable, Collection

from pyspark.sql import Column

from claimpost.functions.text import concat_text


def fill_template(
    template: str, names: Collection[str], get_value: Callable[[str], Column]
) -> Column:
    """Replace each placeholder in ``names`` with ``get_value(name)``, leaving others unchanged.

    The template is split once and the parts are concatenated, so substituted values are never
    scanned for placeholders.
    """
    parts = re.split(r"\{(" + "|".join(map(re.escape, names)) + r")\}", template)
    return concat_text(
        *(get_value(part) if i % 2 else part for i, part in enumerate(parts))
    )
