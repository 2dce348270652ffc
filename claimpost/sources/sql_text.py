"""Minimal parsing and rewriting of caller-supplied SQL before it is sent to a database."""

import re
from collections.abc import Callable, Mapping

# Maximum length of a query parameter in the source systems.
MAX_PARAMETER_LENGTH = 256

# Comments, string literals and quoted identifiers, whose contents must not be parsed as SQL.
_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_COMMENT_OR_QUOTED_RE = re.compile(
    rf"""({_COMMENT_PATTERN})|'[^']*'|"[^"]*"|`[^`]*`|\[[^\]]*\]""", re.DOTALL
)
# Matches :name or @name. The :: and @@ prefixes do not introduce parameters.
_PARAMETER_PATTERN = r"(?<![:@\w])[:@]([A-Za-z_]\w*)"


def stringify_parameters(
    parameters: Mapping[str, object] | None,
) -> dict[str, str | None]:
    """Convert values to strings. Reject overlong ones, as truncation could match another claim."""
    values = {
        name: None if v is None else str(v) for name, v in (parameters or {}).items()
    }
    for name, value in values.items():
        if len(value or "") > MAX_PARAMETER_LENGTH:
            raise ValueError(
                f"parameter {name} is longer than {MAX_PARAMETER_LENGTH} characters"
            )
    return values


def substitute_parameters(
    sql: str,
    values: Mapping[str, str | None],
    render_value: Callable[[str | None], str],
) -> tuple[str, list[str | None]]:
    """Replace parameters with ``render_value(value)``; return the SQL and the values in order."""
    bound_values = []

    def replace_parameter(match: re.Match) -> str:
        if match[1] not in values:
            return match[0]
        bound_values.append(values[match[1]])
        return render_value(bound_values[-1])

    return replace_in_sql(sql, _PARAMETER_PATTERN, replace_parameter), bound_values


def replace_in_sql(
    sql: str, pattern: str, replacement: Callable[[re.Match], str]
) -> str:
    """Replace a pattern outside comments and quotes. Replacement text is not rescanned."""
    parts, offset = [], 0
    for match in re.finditer(pattern, _mask_comments_and_quotes(sql)):
        parts += [sql[offset : match.start()], replacement(match)]
        offset = match.end()
    return "".join(parts) + sql[offset:]


def split_cte_and_subquery(sql: str) -> tuple[str, str]:
    """Split a query into its leading ``WITH`` clause, if any, and the rest as an aliased subquery.

    The clause must stay at the top level, because some databases do not allow CTEs in a subquery.
    """
    masked = _mask_comments_and_quotes(sql).rstrip().removesuffix(";")
    start = depth = 0
    if re.match(r"[\s;]*WITH\b", masked, re.IGNORECASE):
        for token in re.finditer(r"[()]|\bSELECT\b", masked, re.IGNORECASE):
            depth += {"(": 1, ")": -1}.get(token[0], 0)
            if depth == 0 and token[0] != ")":
                start = token.start()
                break
    cte_clause = replace_in_sql(sql[:start], ";", lambda _: " ")
    return cte_clause, f"({sql[start : len(masked)]}\n) result_rows"


def _mask_comments_and_quotes(sql: str) -> str:
    """Mask comments with spaces and quoted text with quote marks, preserving character offsets."""
    return _COMMENT_OR_QUOTED_RE.sub(
        lambda match: (" " if match[1] else "'") * len(match[0]), sql
    )
