"""Tests that every operator returns the same rows after mid-task failures and input repartitioning."""

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from claimpost.llm.decontamination import find_contamination
from claimpost.llm.exact_dedup import exact_duplicates
from claimpost.llm.html_extraction import extract_main_text
from claimpost.llm.piece_encoding import PieceCodec
from claimpost.llm.pii import find_personal_data
from claimpost.llm.quality import QualityModel
from claimpost.llm.queries import (
    END_ID,
    PIECE_MODEL,
    WORD_TOKENIZER,
    resolve_tokenizer_path,
)
from claimpost.llm.simhash import near_duplicate_groups
from claimpost.llm.suffix_dedup import remove_repeated_passages
from claimpost.llm.token_store import TokenStore
from claimpost.llm.toxicity import ToxicityModel
from claimpost.llm.url_filter import BoostingParams, UrlModel, filter_urls
from claimpost.llm.vector_codes import ProductQuantizer
from claimpost.llm.whitening import Whitener
from claimpost.sources.workspace import make_unique_path, materialize
from tests.llm.support import DOCS_SCHEMA, TextGenerator, make_edge_case_docs
from tests.support import as_multiset, make_df

PASSAGE = TextGenerator(15).text(40)


def make_corpus_rows():
    """Return rows with duplicates, a shared passage, a fake email address and a made-up toxic term."""
    text_gen = TextGenerator(16)
    suffixes = ["", PASSAGE, "write to nobody@mail.test", "grobnik"]
    texts = [f"{text_gen.text(60)} {suffixes[n % 4]}" for n in range(80)]
    return [*enumerate(texts + texts[:12]), *make_edge_case_docs()]


def scored(model_type, docs):
    labels = docs.select(
        "doc_id", F.col("text").endswith("grobnik").cast("int").alias("label")
    )
    score = model_type.fit(docs, labels, "label").score(F.col("text"))
    return docs.select("doc_id", F.round(score, 5))


def stored(docs):
    path = make_unique_path(docs.sparkSession, "tokens")
    return TokenStore.write(
        docs, path, resolve_tokenizer_path(WORD_TOKENIZER), END_ID
    ).read()


def as_pages(docs):
    markup = F.concat(F.lit("<nav>Home</nav><article>"), "text")
    return docs.select("doc_id", F.lit("https://site.test/"), markup).toDF(
        "page_id", "url", "html"
    )


def make_benchmark_df(docs):
    return make_df(docs.sparkSession, [(1, PASSAGE)], "item_id long, text string")


def as_vectors(docs):
    counts = [F.regexp_count("text", F.lit(letter)) / 9 for letter in "abdefgik"]
    return docs.select(
        F.col("doc_id").alias("vec_id"), F.array(*counts).alias("embedding")
    )


def coded(docs):
    return ProductQuantizer.fit(as_vectors(docs), entries=40, iterations=2).encode(
        as_vectors(docs)
    )


def whitened(docs):
    whitened_df = Whitener.fit(as_vectors(docs)).transform(as_vectors(docs))
    return whitened_df.withColumn(
        "whitened", F.transform("whitened", lambda value: F.round(value, 6))
    )


def judged(docs):
    url = F.concat(F.lit("https://site.test/"), F.right("text", F.lit(30))).alias("url")
    pages = docs.select(
        F.col("doc_id").alias("page_id"), url, url.contains("@").alias("blocked")
    )
    return filter_urls(pages, [], UrlModel.fit(pages, BoostingParams(trees=3)))


OPERATORS = {
    "html extraction": lambda docs: extract_main_text(as_pages(docs)),
    "quality": lambda docs: scored(QualityModel, docs),
    "toxicity": lambda docs: scored(ToxicityModel, docs),
    "decontamination": lambda docs: find_contamination(docs, make_benchmark_df(docs)),
    "exact dedup": exact_duplicates,
    "personal data": find_personal_data,
    "token store": stored,
    "sentencepiece": lambda docs: PieceCodec(
        resolve_tokenizer_path(PIECE_MODEL), 512
    ).encode(docs),
    "simhash": near_duplicate_groups,
    "suffix dedup": remove_repeated_passages,
    "vector codes": coded,
    "url filter": judged,
    "whitening": whitened,
}


def inject_task_failure(docs, marker_dir):
    """Return the same rows, failing one partition's first task attempt after it emits some output."""

    def fail_once(batches):
        task = TaskContext.get()
        for batch in batches:
            yield batch
            if task.attemptNumber() == 0 and pa.scalar(0) in batch["doc_id"]:
                (marker_dir / str(task.taskAttemptId())).touch()
                raise OSError("this task was lost")

    return docs.mapInArrow(fail_once, docs.schema)


@pytest.fixture(scope="module")
def runs(spark, side_by_side, tmp_path_factory):
    docs = make_df(spark, make_corpus_rows(), DOCS_SCHEMA)
    marker_root = tmp_path_factory.mktemp("failures")
    baseline_df, repartitioned_df = (
        materialize(docs.repartition(partitions)) for partitions in (1, 3)
    )

    def run_operator(name):
        (marker_dir := marker_root / name).mkdir()
        inputs = baseline_df, inject_task_failure(repartitioned_df, marker_dir)
        results = [as_multiset(OPERATORS[name](df)) for df in inputs]
        return *results, list(marker_dir.iterdir())

    return side_by_side(test_failed_tasks_do_not_change_the_result, run_operator)


@pytest.mark.parametrize("name", OPERATORS)
def test_failed_tasks_do_not_change_the_result(runs, name):
    baseline, recovered, failure_markers = runs[name].result()
    assert failure_markers and baseline and recovered == baseline
