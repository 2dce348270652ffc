"""Labelers: cheap, fallible rules that vote on whether a candidate span is personal data.

A vote is 1 for, -1 against, or 0 to abstain. Some labelers judge the span's form by regular
expressions and check digits, some look it up in gazetteers, and some read the words around it.
No list holds all names, so a gazetteer abstains on what it does not know.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimpost.llm.pii_candidates import (
    ACCOUNT_NUMBER,
    GREETINGS,
    ROLES,
    TITLES,
    extract_digits,
)

# Common given and family names in English, French, German and Spanish.
GIVEN_NAMES = """alice ana andreas anna antonio barbara carlos carmen charles daniel david elizabeth
emily emma hans isabel james jane jean jennifer john josé joseph juan julia karen laura linda lisa
lucas luis manuel maria marie mark mary michael michel patricia paul peter pierre richard robert
sarah sophie susan thomas ursula william"""
FAMILY_NAMES = """anderson becker bernard brown davis doe dubois durand fernández fischer garcia
garcía gonzález jackson johnson jones lee lópez martin martínez meyer miller moore moreau müller
petit rodríguez schmidt schneider smith sánchez taylor thompson wagner weber williams wilson"""
# Words indicating that a capitalized phrase names an organization, place or work, not a person.
IMPERSONAL_WORDS = """avenue bank center city college commons company corporation county department
foundation general group hospital inc institute island license ltd national new north office policy
public river road school service services software south states street support team the united
university us"""
# Context words that immediately precede or follow a person's name.
INTRODUCTIONS = (
    "(?:posted|reviewed|signed|written) by|name is|i am|(?:met|spoke) (?:to|with)"
)
PERSONAL_VERBS = "aged asked died explained replied said says told writes wrote"
PERSONAL_STATES = "admitted arrested born diagnosed discharged hired married"
# Email providers, role-based mailboxes and well-known access key prefixes.
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook proton yahoo"
ROLE_MAILBOXES = "admin donotreply info noreply postmaster sales support webmaster"
KEY_PREFIXES = "AIza AKIA ASIA ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"

# Context cues for each kind of PII, and negative cues that indicate a non-sensitive number.
_MAIL_CUES = "contact e-mail email mail reach write"
_PHONE_CUES = (
    "call cell contact fax mobile phone reach tel telefon telephone teléfono téléphone"
)
_ACCOUNT_CUES = (
    "account amex bank card carte iban konto mastercard tarjeta transfer visa"
)
CUES = {
    "email": _MAIL_CUES,
    "ip": "address client host ip",
    "card": _ACCOUNT_CUES,
    "phone": _PHONE_CUES,
    ACCOUNT_NUMBER: _ACCOUNT_CUES,
    "national_id": "id security ssn taxpayer",
    "local_phone": _PHONE_CUES,
    "address": "address deliver live lives moved resides ship",
    "iban": _ACCOUNT_CUES,
    "name": " ".join(
        [*TITLES, *GREETINGS, *ROLES, "am met posted reviewed spoke written"]
    ),
    "secret": "apikey auth bearer key passwd password secret token",
    "spelled_email": _MAIL_CUES,
}
NEGATIVE_CUES = (
    "build checksum commit digest hash invoice isbn md5 order sha1 sha256 sku version"
)

FEATURE_BUCKETS = 1 << 18


def labeler_votes() -> dict[str, Column]:
    """Return each labeler's vote expression for the output of ``find_candidates``."""
    value = F.col("value")
    before = F.col("before")
    after = F.col("after")
    is_email = F.col("kind").isin("email", "spelled_email")
    is_name = F.col("kind") == "name"
    embedded = before.rlike(r"(?:[\p{L}\p{N}/#]|[0-9][.,])\z") | after.rlike(
        r"\A(?:/|[.,-][0-9])"
    )
    is_non_person = is_name & _has_word(value, IMPERSONAL_WORDS)
    has_cue = _by_kind({kind: _has_word(before, cues) for kind, cues in CUES.items()})
    has_cue |= is_name & _has_word(after, f"{PERSONAL_VERBS} {PERSONAL_STATES}")
    return {
        "well_formed": _vote(_is_well_formed(), ~_is_well_formed()),
        "placeholder": _vote(
            against=extract_digits(value).rlike(r"\A(?:(.)\1{6,}+\z|0?123456789)")
        ),
        "part_of_more": _vote(against=embedded),
        "given_name": _vote(is_name & _has_word(value, GIVEN_NAMES)),
        "known_value": _vote(
            is_name & _has_word(value, FAMILY_NAMES)
            | is_email & _has_word(value, MAIL_PROVIDERS)
            | (F.col("kind") == "secret")
            & value.rlike(rf"\A{_regex_alternation(KEY_PREFIXES)}")
        ),
        "known_harmless": _vote(
            against=is_non_person
            | is_email
            & F.lower(value).rlike(rf"\A{_regex_alternation(ROLE_MAILBOXES)}\b")
        ),
        "cue": _vote(has_cue & ~is_non_person),
        "contrary_cue": _vote(against=_has_word(before, NEGATIVE_CUES)),
        "owner": _vote(~is_name & _has_word(before, "her his my our their your")),
        "introduced": _vote(is_name & ~is_non_person & _has_person_context()),
    }


def auxiliary_features() -> dict[str, Column]:
    """Return context features that are available to the classifier but unused by the labelers."""
    return {
        "quoted": F.col("before").rlike(r"[\"']\z") & F.col("after").rlike(r"\A[\"']"),
        "assigned": F.col("before").rlike(r"[:=][ \"']{0,3}\z"),
        "starts_sentence": F.col("before").rlike(r"(?:\A|\n|[.!?] )\z"),
    }


def hashed_features() -> dict[str, Column]:
    """Hash the span's shape, words and context words into buckets, namespaced by kind.

    The classifier learns one weight per bucket. Base spans need no features, so theirs are null.
    """
    value, before, after = (F.lower(column) for column in ("value", "before", "after"))
    name = F.when(F.col("kind") == "name", value)
    word = r"(?:[\p{L}\p{N}]++|[^\p{L}\p{N}\s])"
    shape = F.col("value")
    for pattern, replacement in {
        r"\p{Ll}+": "x",
        r"\p{Lu}+": "X",
        "[0-9]+": "9",
    }.items():
        shape = F.regexp_replace(shape, pattern, replacement)
    features = {
        "shape": shape,
        "first_word": F.substring_index(name, " ", 1),
        "last_word": F.substring_index(name, " ", -1),
        "word_before": F.regexp_substr(before, F.lit(rf"{word}\s*+\z")),
        "words_before": F.regexp_substr(before, F.lit(rf"(?:{word}\s*+){{2}}\z")),
        "word_after": F.regexp_substr(after, F.lit(rf"\A\s*+{word}")),
    }

    def hash_feature(feature: str, text: Column) -> Column:
        bucket = F.pmod(
            F.xxhash64("kind", F.lit(feature), text), F.lit(FEATURE_BUCKETS)
        )
        return F.when(text.isNotNull() & ~F.col("is_base"), bucket.cast("int"))

    return {feature: hash_feature(feature, text) for feature, text in features.items()}


def _vote(in_favor: Column | bool = False, against: Column | bool = False) -> Column:
    return F.when(F.lit(in_favor), 1).when(F.lit(against), -1).otherwise(0)


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _has_word(text: Column, words: str) -> Column:
    return F.lower(text).rlike(
        rf"(?<!\p{{L}}){_regex_alternation(words.lower())}(?!\p{{L}})"
    )


def _by_kind(conditions: Mapping[str, Column]) -> Column:
    """Select the condition for the candidate's kind, or null if none is defined."""
    return F.coalesce(
        *(F.when(F.col("kind") == kind, cond) for kind, cond in conditions.items())
    )


def _has_person_context() -> Column:
    """Check for a title, greeting or role just before a name, or a person-related verb after it."""
    titles, cues = (
        _regex_alternation(" ".join(words).lower())
        for words in (TITLES, GREETINGS + ROLES)
    )
    prefix = rf"(?<!\p{{L}})(?:{titles}\.?|(?:{cues}|{INTRODUCTIONS})[,:]?)\s{{1,3}}\z"
    suffix = rf"\A,? (?:{_regex_alternation(PERSONAL_VERBS)}|(?:is|was) {_regex_alternation(PERSONAL_STATES)})(?!\p{{L}})"
    return F.lower("before").rlike(prefix) | F.col("after").rlike(suffix)


def _is_well_formed() -> Column:
    value = F.col("value")
    checks = {
        ACCOUNT_NUMBER: F.lit(False),
        "national_id": value.rlike(r"\A(?!000|666|9)...-(?!00)..-(?!0000)"),
        "local_phone": extract_digits(value).rlike(r"\A[2-9]..[2-9]"),
        "address": ~value.startswith("0"),
        "iban": _passes_iban_check(F.replace(value, F.lit(" "))),
        "secret": value.rlike(r"\A(?:[^0-9]*+[0-9]++){4}"),
        "spelled_email": value.rlike(r"[ \])](?:com|edu|gov|net|org|[a-z]{2})\z"),
    }
    return F.when(F.col("is_base"), True).otherwise(_by_kind(checks))


def _passes_iban_check(iban: Column) -> Column:
    """Validate the ISO 7064 checksum of an IBAN without spaces.

    With its first four characters moved to the end, the number must equal 1 modulo 97.
    """

    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return (
            remainder * F.when(char_value < 10, 10).otherwise(100) + char_value
        ) % 97

    rotated = F.concat(F.substring(iban, 5, 34), F.substring(iban, 1, 4))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
