"""SentencePiece encoding (via a max-plus parallel scan) and decoding.

Encoding is a Viterbi search over a text's piece lattice, which is normally sequential. Large
documents are distributed across tasks in three steps:

1. Split the document into chunks at arbitrary offsets. For each chunk, compute a transfer matrix of
   best path scores from every candidate piece at its left boundary to every one at its right.
2. Tree-reduce the matrices in Spark using the associative max-plus product, then propagate the best
   state at each boundary back down the tree.
3. Backtrace each chunk's token IDs independently, given its entry and exit states.

Single-chunk documents have no boundaries to resolve, so they need only step 3 and no shuffle.
The IDs match the ``sentencepiece`` library's output for the full text, except that the scan may
choose a different path when a unigram model's best paths tie across a chunk boundary.
"""

import math
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimpost.llm.arrays import lengths_to_bounds, slice_by_size, split_batches
from claimpost.llm.corpus import text_hash, texts_of
from claimpost.llm.max_plus import (
    Chunk,
    find_best_paths,
    split_into_chunks,
    max_plus_product,
    backtrack_states,
    compute_transfer_matrices,
)
from claimpost.llm.piece_model import PieceModel
from claimpost.operators.joins import broadcast_if_small
from claimpost.sources.workspace import materialize, materialize_and_count

CHUNK_CHARS = 16_384
# Number of matrices combined at each node of the reduction tree.
FAN_IN = 64

_ENCODE_BATCH_BYTES = 5 << 20
_TRANSFER_BATCH_BYTES = 1 << 19
_DECODE_BATCH_IDS = 1 << 17
_ENCODED_SCHEMA = "doc_id long, token_ids array<int>, n_chunks int, round_trip boolean"
_CHUNKS_SCHEMA = "serial long, doc_id long, text_hash long, place int, text string, start int, end int"
_MATRICES_SCHEMA = "serial long, place int, matrix array<array<double>>, entries array<int>, exits array<int>"


class PieceCodec:
    """Encodes and decodes text with a SentencePiece model loaded from a file on the driver."""

    def __init__(
        self, model_file: str, chunk_chars: int = CHUNK_CHARS, fan_in: int = FAN_IN
    ):
        self._model = PieceModel(Path(model_file).read_bytes())
        if chunk_chars < 2 * self._model.longest or fan_in < 2:
            raise ValueError(
                "a chunk must hold the longest piece twice, and a node two matrices"
            )
        self._chunk_chars = chunk_chars
        self._fan_in = fan_in

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each row, returning ``doc_id``, ``token_ids``, ``n_chunks`` and ``round_trip``.

        ``round_trip`` is true if the IDs decode to exactly the input text. It is false if the
        model's normalization changes the text, or if it contains U+2581, which decodes to a space.
        Null or empty text yields no IDs. All rows are encoded regardless of ``doc_id``, including
        duplicates. Long texts are split across tasks. Tie-breaking matches ``sentencepiece`` within
        a chunk and is deterministic across chunks. Extra columns are ignored, and empty input
        yields empty output.
        """
        texts = texts_of(docs)
        needs_chunking = F.length("text") > self._chunk_chars
        encoded = texts.where(~needs_chunking).mapInArrow(
            partial(_encode_batches, model=self._model), _ENCODED_SCHEMA
        )
        chunks, chunk_count = materialize_and_count(
            texts.where(needs_chunking)
            .withColumns(
                {"serial": F.monotonically_increasing_id(), "text_hash": text_hash()}
            )
            .mapInArrow(
                partial(_cut, model=self._model, size=self._chunk_chars), _CHUNKS_SCHEMA
            )
            .repartition("serial", "place")
        )
        return (
            encoded.unionByName(self._encode_chunks(chunks)) if chunk_count else encoded
        )

    def decode(self, token_ids: Column) -> Column:
        """Decode token ID arrays to text. Null yields an empty string; unknown IDs are an error."""
        model = self._model

        @F.arrow_udf("string")
        def decode_udf(id_lists: pa.Array) -> pa.Array:
            return _decode_ids(model, id_lists)

        return decode_udf(token_ids)

    def _encode_chunks(self, chunks: DataFrame) -> DataFrame:
        """Encode chunks and reassemble the token IDs for each document.

        ``chunks`` was repartitioned before being materialized, so both passes reuse that layout.
        """
        join_keys = ["serial", "place"]
        matrices = materialize(
            chunks.mapInArrow(
                partial(_compute_transfer_batches, model=self._model), _MATRICES_SCHEMA
            )
        )
        max_chunks = matrices.agg(F.max("place")).first()[0] + 1
        states = _resolve_boundary_states(matrices, max_chunks, self._fan_in)
        spans = matrices.join(states, join_keys).select(
            *join_keys,
            F.get("entries", "entry").alias("first"),
            F.get("exits", "exit").alias("last"),
        )
        span_text = F.substring(
            "text", F.col("first") + 1, F.col("last") - F.col("first")
        )
        encoded_chunks = (
            chunks.join(broadcast_if_small(*materialize_and_count(spans)), join_keys)
            .select(*join_keys, "doc_id", "text_hash", span_text.alias("text"))
            .mapInArrow(
                partial(_backtrace_batches, model=self._model),
                "serial long, place int, doc_id long, text_hash long, ids array<int>",
            )
        )
        sorted_chunks = F.sort_array(F.collect_list(F.struct("place", "ids")))
        encoded_docs = encoded_chunks.groupBy("serial", "doc_id", "text_hash").agg(
            F.flatten(sorted_chunks["ids"]).alias("token_ids"),
            F.count("*").cast("int").alias("n_chunks"),
        )
        round_trip = F.xxhash64(self.decode(F.col("token_ids"))) == F.col("text_hash")
        return encoded_docs.select(
            "doc_id", "token_ids", "n_chunks", round_trip.alias("round_trip")
        )


def _resolve_boundary_states(
    matrices: DataFrame, max_matrices: int, fan_in: int
) -> DataFrame:
    """Return the ``entry`` and ``exit`` state of each matrix on the best path.

    ``max_matrices`` is an upper bound on the number of matrices per document.
    """
    children = F.sort_array(F.collect_list(F.struct("place", "matrix")))[
        "matrix"
    ].alias("children")
    parent = F.floor(F.col("place") / fan_in).cast("int").alias("parent")
    nodes = (
        matrices.groupBy("serial", parent)
        .agg(children)
        .withColumnRenamed("parent", "place")
    )
    if max_matrices <= fan_in:
        nodes = nodes.withColumns({"entry": F.lit(0), "exit": F.lit(0)})
    else:
        products = nodes.select(
            "serial", "place", _multiply_matrices("children").alias("matrix")
        )
        parent_states = _resolve_boundary_states(
            materialize(products), math.ceil(max_matrices / fan_in), fan_in
        )
        nodes = nodes.join(parent_states, ["serial", "place"])
    child_states = _propagate_states("children", "entry", "exit").alias("passages")
    return (
        nodes.select("serial", "place", child_states)
        .select(
            "serial", "place", F.posexplode_outer("passages").alias("child", "passage")
        )
        .select(
            "serial",
            (F.col("place") * fan_in + F.col("child")).alias("place"),
            "passage.*",
        )
    )


def _matrices(children: pa.Scalar) -> list[np.ndarray]:
    return [np.array(matrix) for matrix in children.as_py()]


def _multiply_matrices(children_col: str) -> Column:
    @F.arrow_udf("array<array<double>>")
    def multiply_udf(nodes: pa.Array) -> pa.Array:
        products = [max_plus_product(_matrices(node)).tolist() for node in nodes]
        return pa.array(products, pa.list_(pa.list_(pa.float64())))

    return multiply_udf(children_col)


def _propagate_states(children_col: str, entry_col: str, exit_col: str) -> Column:
    @F.arrow_udf("array<struct<entry: int, exit: int>>")
    def propagate_udf(nodes: pa.Array, entries: pa.Array, exits: pa.Array) -> pa.Array:
        paths = (
            backtrack_states(_matrices(node), entry_state, exit_state)
            for node, entry_state, exit_state in zip(
                nodes, entries.to_pylist(), exits.to_pylist()
            )
        )
        state_pair_type = pa.struct({"entry": pa.int32(), "exit": pa.int32()})
        return pa.array(
            [list(zip(path, path[1:])) for path in paths], pa.list_(state_pair_type)
        )

    return propagate_udf(children_col, entry_col, exit_col)


def _decode_ids(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    bounds = lengths_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    texts = []
    for batch in slice_by_size(bounds, _DECODE_BATCH_IDS):
        batch_bounds = bounds[batch.start : batch.stop + 1]
        texts.append(
            model.decode(
                ids[batch_bounds[0] : batch_bounds[-1]], batch_bounds - batch_bounds[0]
            )
        )
    return pa.concat_arrays(texts)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, limit=_ENCODE_BATCH_BYTES):
        texts = batch["text"]
        ids = find_best_paths(
            model, pa.array(map(model.normalize, texts.to_pylist()), pa.string())
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "token_ids": ids,
                "n_chunks": np.ones(len(batch), np.int32),
                "round_trip": pc.equal(_decode_ids(model, ids), texts),
            }
        )


def _cut(
    batches: Iterator[pa.RecordBatch], model: PieceModel, size: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        rows = [
            (row_index, chunk_index, *chunk)
            for row_index, text in enumerate(batch["text"].to_pylist())
            for chunk_index, chunk in enumerate(
                split_into_chunks(model, model.normalize(text), size)
            )
        ]
        row_indices, chunk_indices, texts, starts, ends = zip(*rows)
        doc_keys = batch.select(["serial", "doc_id", "text_hash"]).take(
            list(row_indices)
        )
        yield pa.record_batch(
            [
                *doc_keys.columns,
                np.int32(chunk_indices),
                pa.array(texts),
                np.int32(starts),
                np.int32(ends),
            ],
            names=[*doc_keys.column_names, "place", *Chunk._fields],
        )


def _compute_transfer_batches(
    batches: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[pa.RecordBatch]:
    offsets_type = pa.list_(pa.int32())
    for batch in split_batches(batches, limit=_TRANSFER_BATCH_BYTES):
        chunks = [Chunk(**row) for row in batch.select(Chunk._fields).to_pylist()]
        unique_chunks = list(set(chunks))
        transfers = list(
            map(
                dict(
                    zip(unique_chunks, compute_transfer_matrices(model, unique_chunks))
                ).get,
                chunks,
            )
        )
        yield pa.record_batch(
            {
                "serial": batch["serial"],
                "place": batch["place"],
                "matrix": pa.array(
                    [transfer.matrix.tolist() for transfer in transfers]
                ),
                "entries": pa.array(
                    [transfer.entries for transfer in transfers], offsets_type
                ),
                "exits": pa.array(
                    [transfer.exits for transfer in transfers], offsets_type
                ),
            }
        )


def _backtrace_batches(
    batches: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, limit=_ENCODE_BATCH_BYTES):
        yield batch.drop_columns("text").append_column(
            "ids", find_best_paths(model, batch["text"])
        )
