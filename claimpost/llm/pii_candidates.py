"""Spans of text that may be personal data, found with Spark's regular expressions.

Patterns are possessive, and start only where a match can start, so that a long run of letters or
digits takes linear time and no stack.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DOCUMENT_KEYS = ["doc_id", "text_hash"]
CONTEXT_CHARS = 40

# Kinds identified by format alone. Each is searched separately for leftmost, non-overlapping
# matches.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?<![0-9][ -]?[0-9])(?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Titles, greetings and roles that precede a person's name, and particles that occur within one.
TITLES = """Dame Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Mx Prof Professor Rev Señor Señora
Sir Sr Sra""".split()
GREETINGS = (
    "Attn Bonjour Cheers Dear Hallo Hello Hi Hola Regards Sincerely Thanks".split()
)
ROLES = """Applicant Author Cardholder Claimant Client Colleague Contact Customer Defendant Doctor
Employee Name Named Nurse Officer Patient Plaintiff Policyholder Signed Student Tenant
Witness""".split()
PARTICLES = "al bin da de del der di dos du la le van von".split()
# Street name suffixes.
STREET_SUFFIXES = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way".split()

_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_NAME_WORD = r"\p{Lu}\p{Ll}{1,30}+"
_NAME_PREFIX = rf"(?:{'|'.join(TITLES + GREETINGS + ROLES)})(?!\p{{L}})"
_NAME_PART = (
    rf"(?!{_NAME_PREFIX})(?:\p{{Lu}}['’])?{_NAME_WORD}(?:-?{_NAME_WORD}){{0,2}}+"
)
_NEXT_PART = rf"(?: (?:\p{{Lu}}\. |(?:{'|'.join(PARTICLES)}) ){{0,2}}{_NAME_PART})"
_AFTER_TITLE = rf"(?<=(?<!\p{{L}})(?:{'|'.join(TITLES)})\.? )"

# Kinds that depend on labeler votes. They share one regex, and the first matching alternative wins.
VOTED_PATTERNS = {
    "national_id": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "local_phone": r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
    "address": rf"[0-9]{{1,5}}(?: {_NAME_WORD}){{1,3}}? (?:{'|'.join(STREET_SUFFIXES)})",
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    "name": rf"(?=\p{{Lu}})(?:{_NAME_PART}{_NEXT_PART}{{1,3}}|{_AFTER_TITLE}{_NAME_PART})",
    "secret": r"(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
    "spelled_email": rf"[\w.+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,4}}",
}
# Kind assigned to a card-length number that fails the Luhn check.
ACCOUNT_NUMBER = "account_number"

KINDS = [*BASE_PATTERNS, ACCOUNT_NUMBER, *VOTED_PATTERNS]

_ANY_VOTED = rf"(?<![\p{{L}}\p{{N}}_-])(?:{'|'.join(VOTED_PATTERNS.values())})(?![\p{{L}}\p{{N}}])"
_SEARCH_PATTERNS = [*BASE_PATTERNS.values(), _ANY_VOTED]


def find_candidates(docs: DataFrame) -> DataFrame:
    """Extract candidate spans per distinct document from ``doc_id``, ``text_hash`` and ``text``.

    Each span has a ``kind``, ``start`` and exclusive ``end`` in code points, the matched ``value``,
    the context ``before`` and ``after`` it, and ``is_base``, true if format alone confirms it.
    """
    matches = F.array(
        *(F.regexp_extract_all("text", F.lit(p), 0) for p in _SEARCH_PATTERNS)
    )
    df = docs.select(
        *DOCUMENT_KEYS, "text", F.posexplode(matches).alias("search", "values")
    )
    gaps = F.coalesce(
        *(
            F.when(F.col("search") == i, F.split("text", p))
            for i, p in enumerate(_SEARCH_PATTERNS)
        )
    )
    df = df.where(F.size("values") > 0).withColumn("gaps", gaps).drop("text")
    gap = F.get("gaps", "ordinal")
    next_gap = F.get("gaps", F.col("ordinal") + 1)
    matches_df = df.select(
        "*", F.posexplode("values").alias("ordinal", "value")
    ).select(
        *DOCUMENT_KEYS,
        "search",
        "ordinal",
        "value",
        (F.length(gap) + F.length("value")).alias("advance"),
        F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"),
        F.left(next_gap, F.lit(CONTEXT_CHARS)).alias("after"),
    )
    end = F.sum("advance").over(
        Window.partitionBy(*DOCUMENT_KEYS, "search").orderBy("ordinal")
    )
    spans_df = matches_df.distinct().withColumns(
        {"end": end.cast("int"), "kind": _classify_kind()}
    )

    is_base_kind = F.col("search") < len(BASE_PATTERNS)
    validated_df = spans_df.withColumn("is_base", is_base_kind & _passes_base_check())
    is_account = (F.col("kind") == "card") & ~F.col("is_base")
    return validated_df.where(F.col("is_base") | is_account | ~is_base_kind).select(
        *DOCUMENT_KEYS,
        F.when(is_account, ACCOUNT_NUMBER).otherwise(F.col("kind")).alias("kind"),
        (F.col("end") - F.length("value")).alias("start"),
        "end",
        "value",
        "before",
        "after",
        "is_base",
    )


def extract_digits(value: Column | str) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _classify_kind() -> Column:
    base = [F.when(F.col("search") == i, kind) for i, kind in enumerate(BASE_PATTERNS)]
    voted = [
        F.when(F.col("value").rlike(rf"\A(?:{p})\z"), k)
        for k, p in VOTED_PATTERNS.items()
    ]
    # Default to "name": a single name after a title is the only match that depends on context.
    return F.coalesce(*base, *voted, F.lit("name"))


def _passes_base_check() -> Column:
    kind = F.col("kind")
    digits = extract_digits("value")
    octets = F.transform(F.split("value", r"\."), lambda octet: octet.try_cast("int"))
    return (
        F.when(
            kind == "ip",
            F.forall(octets, lambda octet: octet.isNotNull() & (octet <= 255)),
        )
        .when(kind == "card", _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
