"""State-mandated coverage wording for denial letters."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimpost.functions.text import concat_text, optional_clause


@dataclass(frozen=True)
class Clause:
    """Text followed by an amount. An optional clause is omitted when its amount is null."""

    lead_text: str
    measure: str
    optional: bool = False


Wording = Sequence[Clause]

# Approved letter text: the denial reason, the state-specific wordings and the default wording.
DENIAL_REASON = "Denial due to policy terms and coverage limitations."
STATE_WORDINGS: Mapping[str, Wording] = {
    "CA": (
        Clause("Bodily injury liability of $", "bi_per_person"),
        Clause(" per person / $", "bi_per_accident"),
        Clause(" per accident, property damage liability of $", "pd_limit"),
        Clause(", comprehensive deductible $", "comp_ded", optional=True),
        Clause(", collision deductible $", "coll_ded", optional=True),
    ),
    "TX": (
        Clause("Liability coverage of $", "bi_per_person"),
        Clause("/", "bi_per_accident"),
        Clause(", property damage $", "pd_limit"),
        Clause(", collision deductible $", "coll_ded", optional=True),
    ),
}
DEFAULT_WORDING: Wording = (
    Clause("Coverage limits: BI ", "bi_per_person"),
    Clause("/", "bi_per_accident"),
    Clause(", PD ", "pd_limit"),
)


def render_wording(
    wording: Wording, get_amount: Callable[[str], Column] = F.col
) -> Column:
    """Render a wording as text. ``get_amount`` maps a measure name to the value to display."""
    parts = []
    for clause in wording:
        amount = get_amount(clause.measure)
        if clause.optional:
            parts.append(optional_clause(clause.lead_text, amount))
        else:
            parts += [clause.lead_text, amount]
    return concat_text(*parts)


def coverage_description(
    state: Column, get_amount: Callable[[str], Column] = F.col
) -> Column:
    """Render the wording for a normalized state, using the default for unlisted or null states."""
    state_cases = (
        F.when(state == code, render_wording(wording, get_amount))
        for code, wording in STATE_WORDINGS.items()
    )
    return F.coalesce(*state_cases, render_wording(DEFAULT_WORDING, get_amount))


def wording_name(state: Column) -> Column:
    """Return the normalized state if it has state-specific wording, otherwise ``default``."""
    return F.when(state.isin(*STATE_WORDINGS), state).otherwise("default")
