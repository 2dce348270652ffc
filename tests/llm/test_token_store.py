"""Tests comparing stored token IDs with the reference tokenizer's output."""

import random
import string
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimpost.llm.queries import (
    WORD_TOKENIZER,
    read_corpus_table,
    stored_token_ids,
    resolve_tokenizer_path,
)
from claimpost.llm.token_encoder import TokenEncoder
from claimpost.llm.token_store import TokenStore
from tests.llm.support import TextGenerator, documents, make_edge_case_docs
from tests.support import as_multiset


def reference_token_ids(texts, name=WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def decode_stored_ids(rows):
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


@pytest.mark.parametrize(
    ("name", "by_words"), [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
@pytest.mark.parametrize("specials", [[], ["<|endoftext|>", "<|ENDOFTEXT|>"]])
def test_word_cache_does_not_change_token_ids(name, by_words, specials):
    rng = random.Random(7)
    fragments = [
        *"aSt1 '.,!<|\n\x1c\x85\xa0éßΣİ̸́=梦😀",
        "'ll",
        "'RE",
        "the",
        *specials,
    ]
    encoder = TokenEncoder(Path(resolve_tokenizer_path(name)).read_text())
    for _ in range(2):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1_000)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            sequence.tolist() for sequence in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts, name)
    assert encoder.by_words == by_words


@pytest.mark.parametrize("neighbour", ["plain", "<|endoftext|>"])
def test_uppercase_letters_with_combining_marks_match_reference(neighbour):
    marks = map(chr, range(0x300, 0x370))
    texts = [
        f"{letter}{mark}an {letter}an"
        for mark in marks
        for letter in string.ascii_uppercase
    ]
    encoder = TokenEncoder(Path(resolve_tokenizer_path(WORD_TOKENIZER)).read_text())
    ids, offsets = encoder.encode(pa.array([neighbour, *texts]))
    assert [sequence.tolist() for sequence in np.split(ids, offsets[1:-1])][
        1:
    ] == reference_token_ids(texts)


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    text_gen = TextGenerator(8)
    rows = [(n, text_gen.text(40)) for n in text_gen.sample(range(900), 600)]
    rows += [(950, text_gen.text(60_000)), *make_edge_case_docs()]
    path = tmp_path_factory.mktemp("tokens") / "with space"
    store = TokenStore.write(
        documents(spark, rows), str(path), resolve_tokenizer_path(WORD_TOKENIZER), 2
    )
    ids = reference_token_ids(text for _, text in rows)
    return (
        path,
        store,
        [(doc_id, [*sequence, 2]) for (doc_id, _), sequence in zip(rows, ids)],
    )


def test_documents_round_trip_in_doc_id_order(written):
    _, store, expected = written
    rows = store.read().orderBy("start").collect()
    assert as_multiset(decode_stored_ids(rows)) == as_multiset(expected)
    assert [row.doc_id for row in rows[2:]] == sorted(
        n for n, _ in expected if n is not None
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.ids) // 4 for row in rows[:-1]),
    ]


def test_filtered_read_returns_only_matching_documents(written):
    _, store, expected = written
    actual = store.read(F.col("doc_id") % 7 == 3).collect()
    assert as_multiset(decode_stored_ids(actual)) == as_multiset(
        row for row in expected if (row[0] or 0) % 7 == 3
    )


def test_zstd_dictionary_improves_compression_of_short_documents(written):
    _, store, expected = written
    short_payloads = [
        np.array(ids, "<u2").tobytes() for n, ids in expected if n in range(900)
    ]
    stored_size = (
        store.index()
        .where(F.col("doc_id").between(0, 899))
        .agg(F.sum("size"))
        .first()[0]
    )
    assert stored_size < 0.9 * sum(
        len(zstandard.compress(payload)) for payload in short_payloads
    )


def test_trains_zstd_dictionary_from_few_long_documents(spark, out_dir):
    rows = [(n, TextGenerator(n).text(3_000)) for n in range(3)]
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    store = TokenStore.write(
        documents(spark, rows), out_dir, tokenizer_path, 2, tokens_per_shard=4_000
    )
    dictionary = Path(out_dir, "dictionary.zstd").read_bytes()
    assert (
        len(dictionary) > 4_000 and zstandard.ZstdCompressionDict(dictionary).dict_id()
    )
    expected = [[*ids, 2] for ids in reference_token_ids(text for _, text in rows)]
    assert sorted(decode_stored_ids(store.read().collect())) == list(
        enumerate(expected)
    )


def test_rejects_existing_directory_and_corrupted_dictionary(spark, tmp_path):
    write_args = (
        documents(spark, []),
        str(tmp_path / "store"),
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
    )
    assert TokenStore.write(*write_args).read().isEmpty()
    with pytest.raises(FileExistsError):
        TokenStore.write(*write_args)
    (tmp_path / "store/dictionary.zstd").write_bytes(
        b"deliberately corrupted for the test"
    )
    with pytest.raises(ValueError, match="dictionary"):
        TokenStore(spark, str(tmp_path / "store"))


def test_sample_documents_match_reference(spark, sample_data, out_dir):
    data_dir = str(sample_data / "sf0.001")
    docs = read_corpus_table(spark, data_dir).orderBy("doc_id").collect()
    ids = [
        np.array([*sequence, 2], "<u4")
        for sequence in reference_token_ids(row.text for row in docs)
    ]
    starts = accumulate(map(len, ids), initial=0)
    assert as_multiset(stored_token_ids(spark, data_dir, out_dir)) == as_multiset(
        (row.doc_id, start, len(sequence), zlib.crc32(sequence))
        for row, sequence, start in zip(docs, ids, starts)
    )
