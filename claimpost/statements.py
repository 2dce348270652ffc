"""Reference SQL statements that specify each job's output.

Most jobs have an adjacent ``.sql`` file of the same name that defines the expected rows in DuckDB
SQL, without regard to scalability. It documents the job and tests validate the job against it, but
no job executes it. In these files, ``{{name}}`` expands to the statement ``name`` as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _texts() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_statement(name: str) -> bool:
    return name in _texts()


def get_statement(name: str) -> str:
    """Return the statement ``name`` expanded into a self-contained query over the input tables."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{get_statement(match[1])})", _texts()[name]
    )
