"""Helpers for building small test corpora. All words, names and numbers are synthetic."""

import math
import random

from pyspark.sql import functions as F

from tests.support import make_df

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    """row kept digest text_hash score serial fingerprint rank kind start code error
whitened a.b""".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Zoë ẞ İ ΣΑΣ 𝐀 梦 😀 é\x00\xa0 ",
    "a" * 3_000,
    "la " * 700,
]


class TextGenerator(random.Random):
    """Generate synthetic text in which a few words are frequent and most are rare."""

    def __init__(self, seed):
        super().__init__(seed)
        syllables = [c + v for c in "bdfgklmnprstvzß" for v in "aeiouéñ"]
        self._words = [
            "".join(self.choices(syllables, k=1 + n % 4)) for n in range(3_000)
        ]

    def words(self, count):
        return [
            self._words[int(len(self._words) ** self.random()) - 1]
            for _ in range(count)
        ]

    def text(self, count):
        return " ".join(self.words(count))


def make_edge_case_docs(first_id=1_000):
    """Return rows with edge-case texts, a duplicate row, two texts sharing an id, and null ids."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    passage = "the very same passage stands in several of these odd rows, word for word"
    return [
        *rows,
        (-5, passage),
        (-5, passage),
        (-5, "another"),
        (None, passage),
        (None, None),
    ]


def documents(spark, rows, partitions=3):
    """Build a ``doc_id``, ``text`` DataFrame with extra columns to expose name collisions."""
    docs = make_df(spark, rows, DOCS_SCHEMA).repartition(partitions)
    return docs.select(
        "*", *(docs.doc_id.cast("string").alias(name) for name in CLASHING_COLUMNS)
    )


def score_texts(spark, model, texts):
    """Return the classifier's score for each text, in input order."""
    scored = documents(spark, list(enumerate(texts))).select(
        "doc_id", model.score(F.col("text"))
    )
    return [score for _, score in sorted(scored.collect())]


def make_edge_case_vectors(dim):
    """Return rows with invalid, short and empty vectors, a duplicate, and shared or null ids."""
    ones = [1.0] * dim
    invalid_values = [None, math.nan, math.inf, -math.inf]
    rows = [(-n, [*ones[1:], value], 1) for n, value in enumerate(invalid_values, 1)]
    rows += [(-5, None, 1), (-6, [], 1), (-7, [-0.25], None)]
    return [
        *rows,
        (-8, ones, 2),
        (-8, ones, 2),
        (-8, [0.5] * dim, 2),
        (None, [-2.0] * dim, 7),
    ]


def filter_finite_vectors(rows):
    """Return the rows whose vector contains only finite values."""
    non_null_rows = [row for row in rows if row[1] is not None and None not in row[1]]
    return [row for row in non_null_rows if all(map(math.isfinite, row[1]))]


def make_embeddings_df(spark, rows, partitions=3):
    """Build a ``vec_id``, ``embedding``, ``label`` DataFrame with extra collision-prone columns."""
    df = make_df(spark, rows, "vec_id long, embedding array<float>, label int")
    clashing_cols = (df.vec_id.cast("string").alias(name) for name in CLASHING_COLUMNS)
    return df.repartition(partitions).select("*", *clashing_cols)
