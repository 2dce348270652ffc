"""Queries that run each operator on a full corpus table with its production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.llm.corpus import text_hash, texts_of
from claimpost.llm.decontamination import find_contamination
from claimpost.llm.exact_dedup import find_exact_duplicates
from claimpost.llm.html_extraction import extract_main_text
from claimpost.llm.labels import held_out
from claimpost.llm.piece_encoding import PieceCodec
from claimpost.llm.pii import find_personal_data
from claimpost.llm.pii_candidates import BASE_PATTERNS
from claimpost.llm.quality import QualityModel
from claimpost.llm.simhash import near_duplicate_groups
from claimpost.llm.suffix_dedup import remove_repeated_passages
from claimpost.llm.token_store import TokenStore
from claimpost.llm.toxicity import MAX_SCORE, ToxicityModel
from claimpost.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    filter_urls,
    label_by_rules,
)
from claimpost.llm.vector_codes import ProductQuantizer
from claimpost.llm.whitening import Whitener
from claimpost.operators.joins import lookup_join
from claimpost.sources.tables import read_raw_table, table_path
from claimpost.sources.workspace import make_unique_path, materialize

QUALITY_THRESHOLD = 0.3
WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 2
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# Arrow batches default to up to 64 MB, and use several times that outside the executor heap.
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table, and lower the session's Arrow batch size unless it is already set."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
    return read_raw_table(spark, str(data_dir), table_name)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the file's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each row in ``pages``, with its length in code points."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "content_path", "by_consensus"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on ``labels``."""
    docs = read_corpus_table(spark, data_dir)
    model = QualityModel.fit(docs, read_corpus_table(spark, data_dir, "labels"))
    return _predict(docs, model.score(F.col("text")), QUALITY_THRESHOLD)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``benchmark`` items leaked by each document, and their maximum coverage.

    Coverage is null for clean documents, since pairs that cannot reach the threshold are not tiled.
    """
    docs = read_corpus_table(spark, data_dir)
    join_keys = ["doc_id", "text_hash"]
    matches = find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).groupBy(*join_keys)
    matches = matches.agg(
        F.max("coverage").alias("coverage"), F.collect_set("item_id").alias("items")
    )
    doc_keys = texts_of(docs).select("doc_id", text_hash().alias("text_hash"))
    return lookup_join(doc_keys, matches, join_keys, null_safe=True).select(
        "doc_id",
        F.isnotnull("coverage").alias("contaminated"),
        "coverage",
        F.coalesce(F.sort_array("items"), F.array()).alias("item_ids"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, report which document to keep among those with identical text."""
    groups = find_exact_duplicates(spark, table_path(str(data_dir), "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on ``labels``."""
    docs = read_corpus_table(spark, data_dir)
    model = ToxicityModel.fit(docs, read_corpus_table(spark, data_dir, "labels"))
    return _predict(docs, model.score(F.col("text")), MAX_SCORE)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts and a digest of the base spans."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in BASE_PATTERNS),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["is_base"])), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to a new token store, then read it back and summarize each document."""
    path = out_dir or make_unique_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    stored_tokens = TokenStore.write(
        read_corpus_table(spark, data_dir), path, tokenizer_path, END_ID
    ).read()
    n_tokens = F.shiftright(F.length("ids"), 2).cast("long")
    return stored_tokens.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, and report whether the text round-trips."""
    codec = PieceCodec(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return codec.encode(read_corpus_table(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ``doc_id`` in its component."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a digest of the remainder."""
    deduplicated = remove_repeated_passages(read_corpus_table(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("remainder")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("remainder", 256).alias("kept_sha256"),
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize ``embeddings`` to four-byte codes, reporting the error per vector and per label."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    quantizer = ProductQuantizer.fit(embeddings)
    encoded = materialize(quantizer.encode(embeddings, ["vec_id", "label"]))
    label_errors = encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return lookup_join(encoded, label_errors, ["label"], null_safe=True).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(quantizer.sha256).alias("codebooks_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each row in ``pages``. The model is trained on the URLs that match a rule."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return filter_urls(pages, URL_RULES, UrlModel.fit(label_by_rules(pages, URL_RULES)))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten ``embeddings`` into one row per vector and principal component, with fit metrics."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    whitener = Whitener.fit(embeddings)
    exploded = F.posexplode("whitened").alias("place", "whitened")
    coordinates = whitener.transform(embeddings).select("vec_id", "deviation", exploded)
    explained_ratios = F.lit(whitener.explained.tolist()).cast("array<double>")
    return coordinates.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(whitener.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained_ratios[F.col("place")].alias("explained"),
        F.lit(whitener.identity_error).alias("identity_error"),
    )


def _predict(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = texts_of(docs).select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
