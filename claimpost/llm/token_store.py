"""Compressed storage for token ids, with random access to individual documents.

Short documents compress poorly on their own, while a large block would have to be decompressed to
read a single document. Instead, a zstandard dictionary is trained once on serialized id arrays and
used to compress each document as a separate frame::

    manifest.json    the dictionary's SHA-256, the token dtype and the end token id; written last
    dictionary.zstd
    shards/*.bin     "TOKZ", the dictionary's SHA-256, then the frames by ascending doc_id
    index/           Parquet: doc_id, shard, offset, size, n_tokens, shard_number, shard_start

Texts are encoded map-side, so the sort shuffles only compressed frames.

Only shards referenced by the index belong to the store. Each task attempt writes its shard under a
unique name, and Spark commits the index rows of only one attempt, so a retried task leaves at most
an orphaned file.
"""

import hashlib
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimpost.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    flatten_bytes,
    slice_by_size,
    run_bounds,
    split_batches,
)
from claimpost.llm.corpus import bounded_sample, text_hash, texts_of
from claimpost.llm.dictionaries import train_dictionary
from claimpost.llm.token_encoder import TokenEncoder
from claimpost.operators.joins import lookup_join
from claimpost.session import get_shuffle_partitions
from claimpost.sources.files import Folder, NewFolder, TaskFolder
from claimpost.sources.workspace import materialized

DICTIONARY_BYTES = 112_640
COMPRESSION_LEVEL = 3
# The dictionary is trained on this many documents, sampled from the whole corpus. A document longer
# than SAMPLE_CHARS contributes an excerpt starting at a pseudorandom offset.
DICTIONARY_SAMPLES, SAMPLE_CHARS = 2_000, 4_096
TOKENS_PER_SHARD = 128 << 20

_MAGIC = b"TOKZ"
_MANIFEST = "manifest.json"
_DICTIONARY = "dictionary.zstd"
_INDEX_SCHEMA = (
    "doc_id long, shard string, offset long, size long, n_tokens long, shard_number int,"
    " shard_start long"
)
_FRAMES_SCHEMA = "doc_id long, text_hash long, n_tokens long, frame binary"
_DOCUMENTS_SCHEMA = "doc_id long, start long, ids binary"
_ENCODE_BATCH_BYTES = 5 << 20
_READ_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class _FrameFormat:
    """The store location and encoding settings that a task needs to read or write frames."""

    uri: str
    dictionary: bytes
    dtype: str
    end_id: int

    @property
    def header(self) -> bytes:
        return _MAGIC + hashlib.sha256(self.dictionary).digest()


class TokenStore:
    """A fully written store. Opening it verifies the dictionary's checksum against the manifest."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        manifest = self._folder.read_json(_MANIFEST)
        with TaskFolder(self._folder.uri).open(_DICTIONARY) as file:
            dictionary = file.read()
        self.dictionary_sha256 = manifest["dictionary_sha256"]
        if hashlib.sha256(dictionary).hexdigest() != self.dictionary_sha256:
            raise ValueError(
                f"the dictionary in {path} is not the one that its manifest names"
            )
        self._format = _FrameFormat(
            self._folder.uri, dictionary, manifest["dtype"], manifest["end_id"]
        )

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str,
        end_id: int,
        tokens_per_shard: int = TOKENS_PER_SHARD,
    ) -> Self:
        """Write the token ids of each full text, followed by ``end_id``. The folder must be new.

        A null or empty text is stored as just ``end_id``. Null document ids sort first, ties are
        broken by text hash, and duplicate rows are preserved. Each text becomes one frame
        regardless of length, other columns are ignored, and an empty DataFrame produces an empty
        store.
        """
        spark, texts = docs.sparkSession, texts_of(docs)
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        encoder = TokenEncoder(tokenizer_json)
        if not 0 <= end_id <= np.iinfo(encoder.dtype).max:
            raise ValueError(
                f"the end id {end_id} does not fit the tokenizer's type of ids"
            )

        dictionary = _train_compression_dictionary(texts, encoder, end_id)
        folder = NewFolder(spark, path)
        layout = _FrameFormat(folder.uri, dictionary, encoder.dtype.str, end_id)
        TaskFolder(folder.uri).put(_DICTIONARY, dictionary)

        compress = partial(
            _compress_documents, layout=layout, tokenizer_json=tokenizer_json
        )
        frames = texts.withColumn("text_hash", text_hash()).mapInArrow(
            compress, _FRAMES_SCHEMA
        )
        with materialized(spark, frames) as (frames, _):
            total_tokens = frames.agg(F.sum("n_tokens")).first()[0] or 0
            parallelism = spark.sparkContext.defaultParallelism
            num_shards = max(math.ceil(total_tokens / tokens_per_shard), parallelism)
            sort_keys = ["doc_id", "text_hash"]
            (
                frames.repartitionByRange(num_shards, *sort_keys)
                .sortWithinPartitions(*sort_keys)
                .withColumn("shard_number", F.spark_partition_id())
                .mapInArrow(partial(_write_shard, layout=layout), _INDEX_SCHEMA)
                .write.parquet(folder / "index")
            )
        manifest = {
            "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
            "tokenizer_sha256": hashlib.sha256(tokenizer_json.encode()).hexdigest(),
            "dtype": layout.dtype,
            "end_id": end_id,
        }
        folder.write_json(_MANIFEST, manifest)
        return cls(spark, path)

    def index(self) -> DataFrame:
        """Return each document's frame location and its global token offset, ``start``."""
        entries = self._spark.read.schema(_INDEX_SCHEMA).parquet(self._folder / "index")
        shard_totals = entries.groupBy("shard_number").agg(
            F.sum("n_tokens").alias("total")
        )
        # The unpartitioned window is cheap because there is only one row per shard.
        shard_offset = F.sum("total").over(Window.orderBy("shard_number")) - F.col(
            "total"
        )
        joined = lookup_join(
            entries, shard_totals.withColumn("before", shard_offset), ["shard_number"]
        )
        start = (F.col("before") + F.col("shard_start")).alias("start")
        return joined.select("doc_id", "shard", "offset", "size", "n_tokens", start)

    def read(self, wanted: Column | None = None) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` for each document.

        ``wanted`` is an optional predicate on the index. Only matching frames are read, and their
        checksums are verified. ``ids`` is a binary column of little-endian unsigned 32-bit integers.
        """
        entries = self.index() if wanted is None else self.index().where(wanted)
        offset_bucket = F.floor(F.col("offset") / _READ_BATCH_BYTES)
        return (
            entries.repartition(
                get_shuffle_partitions(self._spark), "shard", offset_bucket
            )
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(partial(_read_frames, layout=self._format), _DOCUMENTS_SCHEMA)
        )


def _tokenize_to_bytes(
    encoder: TokenEncoder, texts: pa.Array, end_id: int
) -> Iterator[bytes]:
    ids, bounds = encoder.encode(texts)
    end_token = np.array(end_id, encoder.dtype).tobytes()
    return (
        ids[start:stop].tobytes() + end_token for start, stop in zip(bounds, bounds[1:])
    )


def _train_compression_dictionary(
    texts: DataFrame, encoder: TokenEncoder, end_id: int
) -> bytes:
    sample_key = F.xxhash64("doc_id", "text")
    excerpt_start = (
        F.pmod(sample_key, F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1)
        + 1
    )
    excerpt = F.substring("text", excerpt_start.cast("int"), SAMPLE_CHARS)
    excerpts = texts.select(sample_key.alias("draw"), excerpt.alias("excerpt"))
    sampled = bounded_sample(
        excerpts, F.col("draw"), DICTIONARY_SAMPLES, texts.count()
    ).toArrow()
    # Include an empty text so that its end token provides a sample even when there are no documents.
    samples = list(
        _tokenize_to_bytes(
            encoder, pa.array(["", *sampled["excerpt"].to_pylist()]), end_id
        )
    )
    return train_dictionary(
        samples, DICTIONARY_BYTES, 64, string=6, level=COMPRESSION_LEVEL
    )


@lru_cache(maxsize=1)
def _get_cached_encoder(tokenizer_json: str) -> TokenEncoder:
    """Return a per-worker encoder, so that its word cache is reused across tasks."""
    return TokenEncoder(tokenizer_json)


def _compress_documents(
    batches: Iterator[pa.RecordBatch], layout: _FrameFormat, tokenizer_json: str
) -> Iterator[pa.RecordBatch]:
    encoder = _get_cached_encoder(tokenizer_json)
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(layout.dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    for batch in split_batches(batches, limit=_ENCODE_BATCH_BYTES):
        documents = list(_tokenize_to_bytes(encoder, batch["text"], layout.end_id))
        token_counts = pa.array(
            [len(ids) // encoder.dtype.itemsize for ids in documents]
        )
        frames = pa.array(map(compressor.compress, documents), pa.binary())
        metadata = batch.drop_columns("text").append_column("n_tokens", token_counts)
        yield metadata.append_column("frame", frames)


def _write_shard(
    batches: Iterator[pa.RecordBatch], layout: _FrameFormat
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    shard_path = f"shards/{first_batch['shard_number'][0].as_py():07d}-{uuid.uuid4().hex[:16]}.bin"
    with TaskFolder(layout.uri).writing(shard_path) as file:
        offset, token_offset = file.write(layout.header), 0
        for batch in chain([first_batch], batches):
            frames, bounds = flatten_bytes(batch["frame"])
            file.write(frames)
            offsets, starts = offset + bounds, token_offset + lengths_to_bounds(
                batch["n_tokens"].to_numpy()
            )
            offset, token_offset = offsets[-1], starts[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": pa.repeat(shard_path, len(batch)),
                    "offset": offsets[:-1],
                    "size": np.diff(offsets),
                    "n_tokens": batch["n_tokens"],
                    "shard_number": batch["shard_number"],
                    "shard_start": starts[:-1],
                }
            )


def _read_frames(
    batches: Iterator[pa.RecordBatch], layout: _FrameFormat
) -> Iterator[pa.RecordBatch]:
    folder = TaskFolder(layout.uri)
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(layout.dictionary)
    )
    for entries in chain.from_iterable(map(_group_contiguous_entries, batches)):
        shard_path, bounds = entries["shard"][0].as_py(), lengths_to_bounds(
            entries["size"].to_numpy()
        )
        with folder.open(shard_path) as file:
            if file.read_at(len(layout.header), 0) != layout.header:
                raise ValueError(
                    f"{shard_path} was not written with this store's dictionary"
                )
            frames = file.read_at(bounds[-1], entries["offset"][0].as_py())
        documents = [
            decompressor.decompress(frames[a:b]) for a, b in zip(bounds, bounds[1:])
        ]
        ids = np.frombuffer(b"".join(documents), layout.dtype)
        bounds = lengths_to_bounds(
            [len(document) // ids.itemsize * 4 for document in documents]
        )
        uint32_ids = binary_array(ids.astype("<u4").view(np.uint8), bounds)
        yield entries.select(["doc_id", "start"]).append_column("ids", uint32_ids)


def _group_contiguous_entries(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index entries whose frames are contiguous in a shard, so each group takes one read."""
    bounds = lengths_to_bounds(entries["size"].to_numpy())
    shard_indices = entries["shard"].dictionary_encode().indices.to_numpy()
    runs = run_bounds(shard_indices, entries["offset"].to_numpy() - bounds[:-1])
    for start, end in zip(runs, runs[1:]):
        for chunk in slice_by_size(bounds[start : end + 1], _READ_BATCH_BYTES):
            yield entries[start:end][chunk]
