"""Render plain-text letters from templates.

Templates are compiled to column expressions. Subjects and bodies are rendered after all joins to
avoid shuffling their text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.functions.templates import fill_template
from claimpost.functions.text import vehicle_label
from claimpost.functions.wording import DENIAL_REASON, coverage_description
from claimpost.operators.joins import lookup_join
from claimpost.plans.coverage.pivot import MEASURE_NAMES
from claimpost.plans.letters.book import Book
from claimpost.schemas import CLAIM_DETAILS
from claimpost.sources.tables import Location, read_table, collect_settings_rows

VEHICLE_PLACEHOLDERS = ("vehicle", *MEASURE_NAMES, "coverage_description")


@dataclass(frozen=True)
class Template:
    """Template strings for a letter type. ``vehicle_line`` is repeated for each claim vehicle."""

    letter_type: str
    subject: str
    body: str
    vehicle_line: str

    def line(self, get_column: Callable[[str], Column] = F.col) -> Column:
        """Render a vehicle line, resolving its attributes, amounts and state via ``get_column``."""

        def resolve_placeholder(name: str) -> Column:
            if name == "coverage_description":
                return coverage_description(get_column("state"), get_column)
            return vehicle_label(get_column) if name == "vehicle" else get_column(name)

        return fill_template(
            self.vehicle_line, VEHICLE_PLACEHOLDERS, resolve_placeholder
        )


def read_templates(spark: SparkSession, location: Location) -> list[Template]:
    """Load the templates from the ``letter_templates`` table."""
    rows = collect_settings_rows(
        read_table(spark, location, "letter_templates"), "letter_templates"
    )
    return [Template(**row.asDict()) for row in rows]


def build_claim_contexts(
    book: Book, templates: Sequence[Template], vehicles: DataFrame | None = None
) -> DataFrame:
    """Build one template context row per claim, with its details and ``vehicle_lines``.

    ``vehicle_lines`` holds one text block per template. Collecting a claim's lines is unavoidable,
    as they all go into one letter. A claim without vehicles gets one line rendered from nulls.

    Pass ``vehicles`` to reuse the book's claim vehicles if they are already joined to coverage.
    """
    if vehicles is None:
        vehicles = book.with_coverage(book.claimed_vehicles())
    line_cols = {
        f"line_{index}": template.line() for index, template in enumerate(templates)
    }
    blocks = [
        F.array_join(F.sort_array(F.collect_list(name)), "\n") for name in line_cols
    ]
    # Partial aggregation does not shrink collect_list, so shuffle the amounts before rendering.
    lines_by_claim = (
        vehicles.repartition("claim_id")
        .withColumns(line_cols)
        .groupBy("claim_id")
        .agg(F.array(*blocks).alias("vehicle_lines"))
    )
    default_lines = F.array(
        *(template.line(lambda _: F.lit(None)) for template in templates)
    )
    vehicle_lines = F.coalesce("vehicle_lines", default_lines).cast("array<string>")
    return book.claims.join(lines_by_claim, "claim_id", "left").withColumn(
        "vehicle_lines", vehicle_lines
    )


def render_letter_columns(templates: Sequence[Template]) -> list[Column]:
    """Return ``subject`` and ``body`` for ``build_claim_contexts`` rows with a ``letter_type``."""
    common_values = {name: F.col(name) for name in CLAIM_DETAILS} | {
        "denial_reason": F.lit(DENIAL_REASON)
    }
    blocks = F.col("vehicle_lines")
    subjects, bodies = [], []
    for index, template in enumerate(templates):
        values = common_values | {"vehicle_lines": blocks[index]}
        matches_template = blocks.isNotNull() & (
            F.col("letter_type") == template.letter_type
        )
        subjects.append(
            F.when(
                matches_template, fill_template(template.subject, values, values.get)
            )
        )
        bodies.append(
            F.when(matches_template, fill_template(template.body, values, values.get))
        )
    null_string = F.lit(None).cast("string")
    return [
        F.coalesce(*subjects, null_string).alias("subject"),
        F.coalesce(*bodies, null_string).alias("body"),
    ]


def render_all_letters(book: Book, templates: Sequence[Template]) -> DataFrame:
    """Render a letter of every type for every claim."""
    letter_types = F.lit([template.letter_type for template in templates]).cast(
        "array<string>"
    )
    letters = build_claim_contexts(book, templates).withColumn(
        "letter_type", F.explode(letter_types)
    )
    return letters.select(
        "claim_id", "letter_type", "claim_number", *render_letter_columns(templates)
    )


def with_letters(
    df: DataFrame, claim_contexts: DataFrame, templates: Sequence[Template]
) -> DataFrame:
    """Add the ``subject`` and ``body`` for each row's ``claim_id`` and ``letter_type``.

    Both are null if the claim is missing from ``claim_contexts`` or no template matches.
    """
    nested = df.select(F.struct("*").alias("_own"), "claim_id", "letter_type")
    return lookup_join(nested, claim_contexts, ["claim_id"]).select(
        "_own.*", *render_letter_columns(templates)
    )


def render_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the subject and body for every combination of claim and template.

    Unrecognized placeholders, such as ``{signature}``, are left unchanged for the adjuster to
    fill in.
    """
    return render_all_letters(
        Book.read(spark, data_dir), read_templates(spark, data_dir)
    )
