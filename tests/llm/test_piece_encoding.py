"""Tests comparing max-plus scan tokenization with the ``sentencepiece`` library."""

import random
import struct
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from claimpost.llm.max_plus import max_plus_product
from claimpost.llm.piece_encoding import PieceCodec
from claimpost.llm.queries import (
    PIECE_MODEL,
    read_corpus_table,
    sentence_piece_ids,
    resolve_tokenizer_path,
)
from tests.llm.support import TextGenerator, documents, make_edge_case_docs
from tests.support import as_multiset, make_df


def make_unigram_model(score_step=1):
    """Return a small unigram model with synthetic scores, serialized as a protobuf."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    rng = random.Random(9)
    texts = sorted({"".join(rng.choices("▁abl", k=1 + n % 5)) for n in range(200)})
    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    pieces += [
        encode_piece(text, -rng.randrange(256, 2_048, score_step) / 256, 1)
        for text in texts
    ]
    byte_fallback = encode_field(2, b"\x18\x01\x98\x02\x01")
    preserve_whitespace = encode_field(3, b"\x20\x00")
    return b"".join(pieces) + byte_fallback + preserve_whitespace


def make_overlapping_piece_rows():
    """Return rows whose pieces overlap enough that segmentation depends on distant characters."""
    text_gen = TextGenerator(10)
    alphabets = [" a", "ab", " ", "=-", "the in\n", "é梦😀 x", "0.", "abl "]
    texts = [
        "".join(text_gen.choices(alphabets[n % 8], k=text_gen.randrange(400)))
        for n in range(64)
    ]
    return [
        *enumerate([*texts, text_gen.text(2_000), "a" * 31, "a" * 32, "a" * 64]),
        *make_edge_case_docs(),
    ]


@pytest.mark.parametrize(("chunk_chars", "fan_in"), [(16_384, 64), (32, 8)])
def test_bpe_ids_match_sentencepiece_regardless_of_chunking(spark, chunk_chars, fan_in):
    path = resolve_tokenizer_path(PIECE_MODEL)
    rows = [*make_overlapping_piece_rows(), (-1, "a▁b"), (-2, "a▁b " * 20)]
    processor = SentencePieceProcessor(model_file=path)
    actual = PieceCodec(path, chunk_chars, fan_in).encode(documents(spark, rows))
    assert as_multiset(actual.drop("n_chunks")) == as_multiset(
        (n, processor.encode(text or ""), "▁" not in (text or "")) for n, text in rows
    )


def test_unigram_scores_match_sentencepiece(spark, tmp_path):
    (path := tmp_path / "unigram.model").write_bytes(make_unigram_model())
    processor = SentencePieceProcessor(model_file=str(path))
    rows = make_overlapping_piece_rows()

    def score(ids):
        return sum(map(processor.get_score, ids))

    actual = (
        PieceCodec(str(path), chunk_chars=50).encode(documents(spark, rows)).collect()
    )
    assert as_multiset(
        (row.doc_id, score(row.token_ids), row.round_trip) for row in actual
    ) == as_multiset((n, score(processor.encode(text or "")), True) for n, text in rows)


def test_unigram_ties_match_sentencepiece_within_chunk_and_are_deterministic_across_chunks(
    spark, tmp_path
):
    (path := tmp_path / "unigram.model").write_bytes(make_unigram_model(score_step=512))
    processor = SentencePieceProcessor(model_file=str(path))
    rows = make_overlapping_piece_rows()
    actual = PieceCodec(str(path)).encode(documents(spark, rows))
    assert as_multiset(actual.select("doc_id", "token_ids")) == as_multiset(
        (n, processor.encode(text or "")) for n, text in rows
    )
    chunked_codec = PieceCodec(str(path), chunk_chars=50)
    first_run, second_run = (
        chunked_codec.encode(documents(spark, rows, partitions))
        for partitions in (1, 3)
    )
    assert as_multiset(first_run) == as_multiset(second_run)


def test_max_plus_product_is_associative():
    a, b, c = (
        np.random.default_rng(n).integers(-9, 9, (n + 2, n + 3)) for n in range(3)
    )
    assert np.array_equal(
        max_plus_product([max_plus_product([a, b]), c]),
        max_plus_product([a, max_plus_product([b, c])]),
    )


def test_decoding_matches_sentencepiece(spark):
    path = resolve_tokenizer_path(PIECE_MODEL)
    rng = random.Random(11)
    processor = SentencePieceProcessor(model_file=path)
    codec = PieceCodec(path)
    sequences = [
        [],
        [1, *processor.encode(" two  spaces"), 2],
        [0, 272],
        [258, 272],
        [35, 272],
    ]
    sequences += [rng.choices(range(259, 32_000), k=9) for _ in range(50)]
    ids_df = make_df(
        spark, list(enumerate([*sequences, None])), "n int, ids array<int>"
    )
    decoded = ids_df.select("n", codec.decode(F.col("ids")))
    assert as_multiset(decoded) == as_multiset(
        enumerate([*map(processor.decode, sequences), ""])
    )
    assert codec.encode(documents(spark, [])).isEmpty()


def test_sample_documents_match_sentencepiece(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    processor = SentencePieceProcessor(
        model_proto=Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes()
    )
    actual = sentence_piece_ids(spark, data_dir).collect()
    assert max(row.n_chunks for row in actual) > 1
    assert as_multiset(
        (row.doc_id, row.token_ids, row.round_trip) for row in actual
    ) == as_multiset(
        (row.doc_id, processor.encode(row.text), True)
        for row in read_corpus_table(spark, data_dir).collect()
    )
