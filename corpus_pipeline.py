"""Corpus pipeline: toxicity filtering, deduplication, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
corpus tables. A run writes its results under ``out_dir``::

    1-toxicity.json               completion marker with the stage's output folder and row count
    ...
    5-sentencepiece.json
    5-sentencepiece-<time>/       token ids, as Parquet
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimpost.llm.decontamination import drop_contaminated
from claimpost.llm.exact_dedup import drop_exact_duplicates
from claimpost.llm.piece_encoding import PieceCodec
from claimpost.llm.queries import PIECE_MODEL, read_corpus_table, resolve_tokenizer_path
from claimpost.llm.simhash import drop_near_duplicates
from claimpost.llm.toxicity import ToxicityModel
from claimpost.sources.files import Folder, NewFolder
from claimpost.sources.workspace import (
    make_unique_name,
    make_unique_path,
    write_and_count,
)

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on ``labels``.

    Texts are scored without truncation, null is treated as empty, and duplicate rows are kept or
    dropped together. All columns are preserved regardless of name. Empty input gives empty output.
    """
    return ToxicityModel.fit(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest ``doc_id``.

    Texts are compared without truncation, null equals the empty string, and duplicate rows collapse
    to one. All columns are preserved regardless of name. Empty input gives empty output.
    """
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ``doc_id`` in each SimHash cluster.

    Texts are hashed without truncation, texts with no words form one cluster, and duplicate rows
    collapse to one. All columns are preserved regardless of name. Empty input gives empty output.
    """
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any ``benchmark`` item.

    Texts are searched without truncation, null and empty texts are kept, and duplicate rows are
    kept or dropped together. All columns are preserved regardless of name. Empty input gives empty
    output.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids and flag whether the encoding round-trips.

    Very long texts are split across tasks, null and empty texts produce no ids, and duplicate rows
    are each encoded. Other columns are dropped. Empty input gives empty output.
    """
    return PieceCodec(resolve_tokenizer_path(PIECE_MODEL)).encode(docs)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("simhash_dedup", without_near_copies),
    ("decontamination", without_benchmark_leaks),
    ("sentencepiece", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's persisted output.

    Each stage's output is written as Parquet, read back, and deleted once the next stage completes.
    Reusing an earlier run's ``out_dir`` resumes after its last completed stage, whose files are
    left in place. If ``out_dir`` is omitted, a new directory is created in the shared folder.
    """
    run_folder = Folder(spark, out_dir or make_unique_path(spark, "corpus"))
    docs = read_corpus_table(spark, sf_dir)
    source = str(sf_dir).rstrip("/")
    steps = [
        (f"{number}-{name}", stage) for number, (name, stage) in enumerate(STAGES, 1)
    ]
    completed = [
        run_folder.read_json(f"{step}.json")
        for step, _ in steps
        if run_folder.contains(f"{step}.json")
    ]
    if completed:
        if completed[-1]["source"] != source:
            raise ValueError(
                f"{run_folder.path} holds a run on {completed[-1]['source']}, not on {source}"
            )
        docs = spark.read.parquet(run_folder / completed[-1]["folder"])

    previous_output = None
    for step, stage in steps[len(completed) :]:
        output = NewFolder(spark, run_folder / (folder_name := make_unique_name(step)))
        try:
            row_count = write_and_count(stage(spark, docs, sf_dir), output)
        except Exception:
            output.remove()
            raise
        run_folder.write_json(
            f"{step}.json", {"source": source, "folder": folder_name, "rows": row_count}
        )
        log.info("%s kept %d rows", step, row_count)
        if previous_output:
            previous_output.remove()
        docs = spark.read.parquet(output.path)
        previous_output = output
    return docs
