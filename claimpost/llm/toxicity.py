"""A toxicity classifier based on compression distance.

One zstandard dictionary is trained on the non-toxic (``ordinary``) examples, and another on the
toxic windows of the toxic examples. Every window of a document is compressed with both, and is
flagged if the bytes saved by the toxic dictionary reach a threshold. The window widths, that
threshold, and the mapping from flagged windows to a probability are calibrated on examples held
out from the dictionaries that score them.

A window is up to four consecutive words, lowercased and stripped of punctuation. Windows are kept
short because every non-toxic word next to an insult favours the non-toxic dictionary. Each width
has its own toxic dictionary, so that the words of a toxic phrase are not flagged individually.
"""

import math
from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations, product
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from claimpost.llm.arrays import lengths_to_bounds, split_batches, iter_text_slices
from claimpost.llm.corpus import text_or_empty
from claimpost.llm.dictionaries import train_raw_dictionary
from claimpost.llm.labels import sample_training_examples, add_sample_weights
from claimpost.llm.logistic import fit_logistic, log_loss, marginal_loss, sigmoid
from claimpost.llm.toxic_windows import (
    NUM_FOLDS,
    explode_held_out_folds,
    find_toxic_windows,
)
from claimpost.llm.words import WordSpans, tokenize_words
from claimpost.sources.workspace import materialized

MAX_EXAMPLES = 20_000
MAX_SCORE = 0.5
# Fits about 20,000 toxic words. Beyond that, the trainer keeps those with the most frequent substrings.
DICTIONARY_BYTES = 1 << 18
# Candidate thresholds for flagging a window, in bytes saved.
THRESHOLDS = (1, 2, 3, 4, 5, 6)
PASSAGE_WORDS = 256

# Zstandard stores a block raw unless compression shrinks it, and does not search its last bytes for
# matches. Each window is therefore padded with these bytes, which never occur in a word.
PREAMBLE = bytes(24)
POSTAMBLE = bytes(range(1, 17))

# Short segments pick out frequent words from non-toxic text; long ones rarely split a toxic window.
_ORDINARY_SEGMENT, _TOXIC_SEGMENT = 48, 4_096
_TRAINING_BYTES = 8 << 20
_SCORING_BATCH_BYTES = 2 << 20
# Each extra width costs another pass over the corpus, so it must reduce the loss by this fraction.
_MIN_GAIN = 0.05
# Prior weights for the intercept and the log-scaled counts from ``Dictionaries.flags``. A text is
# assumed to be non-toxic unless it has flagged windows.
_PRIOR_WEIGHTS = np.array([-3.0, 0.0, 1.5, 1.5])
_COUNT_UNITS = (16, 4, 4)
# Candidate strengths of L2 regularization towards the prior weights, selected by marginal loss.
_RIDGE_PENALTIES = (0.3, 0.03, 0.003)
_DICTIONARIES_SCHEMA = pa.schema(
    {
        "left_out": pa.int32(),
        "ordinary": pa.binary(),
        "toxic": pa.map_(pa.int32(), pa.binary()),
    }
)

_Phrase = tuple[bytes, ...]


class FlaggingConfig(NamedTuple):
    """The window widths to compress and the minimum bytes saved to flag a window."""

    widths: tuple[int, ...]
    threshold: int


@dataclass(frozen=True)
class Dictionaries:
    """The non-toxic dictionary, plus a toxic dictionary for each width that has toxic windows."""

    ordinary: bytes
    toxic: dict[int, bytes]

    def savings(self, words: WordSpans, width: int) -> np.ndarray:
        """Return the bytes saved by the toxic dictionary for the window starting at each word.

        Savings are relative to the non-toxic dictionary. Windows that the toxic dictionary does not
        shrink get zero and skip the second compression.
        """
        starts = words.window_starts(width)
        windows = words.windows(starts, width).dictionary_encode()
        toxic_sizes = _compressed_lengths(
            windows.dictionary, self.toxic.get(width, b"")
        )
        compressible = np.flatnonzero(
            toxic_sizes < pc.binary_length(windows.dictionary).to_numpy()
        )
        non_toxic_sizes = toxic_sizes.copy()
        non_toxic_sizes[compressible] = _compressed_lengths(
            windows.dictionary.take(compressible), self.ordinary
        )
        savings = np.zeros(len(words.starts), np.int32)
        savings[starts] = (non_toxic_sizes - toxic_sizes)[windows.indices.to_numpy()]
        return savings

    def flags(self, texts: pa.Array, configs: Sequence[FlaggingConfig]) -> np.ndarray:
        """Return three counts for each config and text.

        These are the number of words, the total bytes saved by flagged windows, and the maximum
        bytes saved within one passage.
        """
        words = tokenize_words(texts)
        widths = {width for config in configs for width in config.widths}
        savings = {width: self.savings(words, width) for width in widths}
        result = np.zeros((len(configs), len(texts), 3), np.int64)
        for counts, config in zip(result, configs):
            bytes_saved = np.zeros(len(words.starts), np.int32)
            for width in config.widths:
                bytes_saved += np.where(
                    savings[width] >= config.threshold, savings[width], 0
                )
            prefix_sums = lengths_to_bounds(bytes_saved)
            flagged = np.flatnonzero(bytes_saved)
            doc_indices = np.searchsorted(words.bounds, flagged, "right") - 1
            passage_ends = np.minimum(
                flagged + PASSAGE_WORDS, words.bounds[doc_indices + 1]
            )
            counts[:, 0], counts[:, 1] = np.diff(words.bounds), np.diff(
                prefix_sums[words.bounds]
            )
            np.maximum.at(
                counts[:, 2],
                doc_indices,
                prefix_sums[passage_ends] - prefix_sums[flagged],
            )
        return result


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: dictionaries, flagging config and logistic regression weights."""

    dictionaries: Dictionaries
    flagging: FlaggingConfig
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        max_examples: int = MAX_EXAMPLES,
        dictionary_bytes: int = DICTIONARY_BYTES,
    ) -> Self:
        """Fit a model to ``label_col`` on at most ``max_examples`` full texts, with no holdout set.

        Rows with a null id or label are skipped, near-duplicates with the same label share the
        weight of one example, and other columns are ignored. If either class has no examples, as
        with an empty DataFrame, the model flags nothing and classifies every text as non-toxic.
        """
        examples = add_sample_weights(
            sample_training_examples(docs, labels, label_col, max_examples)[0]
        )
        examples = examples.withColumn(
            "fold", F.pmod("draw", F.lit(NUM_FOLDS)).cast("int")
        )
        with materialized(docs.sparkSession, examples.repartition("draw")) as (
            examples,
            _,
        ):
            fold_dicts = _train_fold_dictionaries(examples, dictionary_bytes)
            return cls(fold_dicts[NUM_FOLDS], *_calibrate(examples, fold_dicts))

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic, using all its windows without truncation.

        A null or empty text has no windows. Identical texts get identical scores.
        """

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            chunks = iter_text_slices(texts, _SCORING_BATCH_BYTES)
            flag_counts = [
                self.dictionaries.flags(chunk, [self.flagging])[0] for chunk in chunks
            ]
            return pa.array(self.probabilities(np.vstack(flag_counts)))

        return toxicity(F.coalesce(text, F.lit("")))

    def probabilities(self, flag_counts: np.ndarray) -> np.ndarray:
        """Return the toxicity probability for each row of three counts from ``Dictionaries.flags``."""
        return sigmoid(_build_features(flag_counts) @ self.weights)

    def drop_toxic(self, docs: DataFrame, max_score: float = MAX_SCORE) -> DataFrame:
        """Return the rows of ``docs`` that score below ``max_score``, preserving all columns.

        The filter depends only on the text, so duplicate rows are kept or dropped together and no
        column names can collide. An empty DataFrame stays empty.
        """
        return docs.where(self.score(text_or_empty()) < max_score)


def build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that finds matches of five or more bytes anywhere in a raw dictionary."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=5,
        search_log=5,
        hash_log=20,
        chain_log=20,
        window_log=23,
    )
    dict_data = zstandard.ZstdCompressionDict(
        dictionary + POSTAMBLE[::-1], dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dict_data.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dict_data, compression_params=params)


def _compressed_lengths(windows: pa.Array, dictionary: bytes) -> np.ndarray:
    """Return each window's compressed length, excluding frame and padding overhead."""
    compress = build_compressor(dictionary).compress
    padded = pc.binary_join_element_wise(PREAMBLE, windows, POSTAMBLE, b"")
    frames = map(compress, padded.to_numpy(zero_copy_only=False))
    return np.fromiter(map(len, frames), np.int32) - len(compress(PREAMBLE + POSTAMBLE))


def _train_fold_dictionaries(examples: DataFrame, size: int) -> list[Dictionaries]:
    """Train dictionaries for each held-out fold. The last entry is trained on all examples."""
    is_toxic = F.col("label") == 1
    toxic_weight, total_weight, non_toxic_bytes = examples.agg(
        F.sum(F.when(is_toxic, F.col("weight"))),
        F.sum("weight"),
        F.sum(F.when(~is_toxic, F.octet_length("text"))),
    ).first()
    fold_dicts = [Dictionaries(b"", {})] * (NUM_FOLDS + 1)
    if not (toxic_weight and non_toxic_bytes):
        return fold_dicts

    def train_fold(rows: pa.Table) -> pa.Table:
        samples, windows = (
            sorted(rows[name].drop_null().to_pylist()) for name in ("sample", "window")
        )
        record = {"left_out": rows["left_out"][0].as_py()} | vars(
            _build_dictionaries(samples, windows, size)
        )
        return pa.Table.from_pylist([record], _DICTIONARIES_SCHEMA)

    non_toxic_samples = _train_shard_dictionaries(
        examples.where(~is_toxic), non_toxic_bytes, size
    )
    toxic_windows = find_toxic_windows(examples, toxic_weight / total_weight)
    grouped = non_toxic_samples.unionByName(
        toxic_windows, allowMissingColumns=True
    ).groupBy("left_out")
    for row in (
        grouped.applyInArrow(train_fold, from_arrow_schema(_DICTIONARIES_SCHEMA))
        .toArrow()
        .to_pylist()
    ):
        fold_dicts[row["left_out"]] = Dictionaries(row["ordinary"], dict(row["toxic"]))
    return fold_dicts


def _build_dictionaries(
    samples: list[bytes], windows: list[bytes], size: int
) -> Dictionaries:
    phrases = _find_minimal_windows(windows)
    toxic_dicts = {}
    for width in sorted(set(map(len, phrases))):
        width_windows = [
            window for phrase, window in phrases.items() if len(phrase) == width
        ]
        # The trainer may skip the end of its input, so include each window twice.
        toxic_dicts[width] = train_raw_dictionary(
            2 * width_windows, size, _TOXIC_SEGMENT
        )
    clean_samples = [
        _remove_toxic_phrases(phrases, list(toxic_dicts), sample) for sample in samples
    ]
    return Dictionaries(
        train_raw_dictionary(clean_samples, size, _ORDINARY_SEGMENT), toxic_dicts
    )


def _train_shard_dictionaries(
    examples: DataFrame, text_bytes: int, size: int
) -> DataFrame:
    """Train a dictionary per shard and emit it as a ``sample`` for each ``left_out`` fold but its own.

    The trainer works in memory, so sharding avoids loading all the texts in a single task.
    """

    def train_shard(shard: pa.Table) -> pa.Table:
        chunks = iter_text_slices(shard.sort_by("draw")["text"].combine_chunks())
        texts = [
            text
            for chunk in chunks
            for text in tokenize_words(chunk).texts().to_pylist()
        ]
        sample = train_raw_dictionary(texts, size, _ORDINARY_SEGMENT)
        return pa.table({"fold": shard["fold"][:1], "sample": [sample]})

    shard_id = F.pmod(
        "draw", F.lit(NUM_FOLDS * math.ceil(text_bytes / NUM_FOLDS / _TRAINING_BYTES))
    )
    shards = examples.withColumn("shard", shard_id).groupBy("shard")
    shard_dicts = shards.applyInArrow(train_shard, "fold int, sample binary")
    shard_dicts = shard_dicts.withColumn("left_out", explode_held_out_folds())
    return shard_dicts.where(F.col("fold") != F.col("left_out")).select(
        "left_out", "sample"
    )


def _find_minimal_windows(windows: list[bytes]) -> dict[_Phrase, bytes]:
    """Return the windows that contain no shorter toxic window, keyed by their words.

    This excludes windows that only add non-toxic context to a toxic phrase.
    """
    phrases = {tuple(window.split()): window for window in windows}

    def has_toxic_subphrase(phrase: _Phrase) -> bool:
        subphrases = {
            phrase[a:b] for a, b in combinations(range(len(phrase) + 1), 2)
        } - {phrase}
        return not phrases.keys().isdisjoint(subphrases)

    return {
        phrase: window
        for phrase, window in phrases.items()
        if not has_toxic_subphrase(phrase)
    }


def _remove_toxic_phrases(
    phrases: Container[_Phrase], widths: Sequence[int], sample: bytes
) -> bytes:
    """Remove incidental toxic phrases from a non-toxic sample, or they would show no savings."""
    words = tuple(sample.split())
    toxic_indices = set()
    for width in widths:
        for start in range(len(words) - width + 1):
            if words[start : start + width] in phrases:
                toxic_indices.update(range(start, start + width))
    return b" ".join(
        word for index, word in enumerate(words) if index not in toxic_indices
    )


def _calibrate(
    examples: DataFrame, fold_dicts: Sequence[Dictionaries]
) -> tuple[FlaggingConfig, np.ndarray]:
    """Select the flagging config and weights that maximize the penalized likelihood of the labels.

    The final toxic dictionaries are larger than a fold's, so they produce more chance matches.
    Non-toxic examples are therefore scored against the final ones. This causes no leakage, since
    toxic dictionaries contain no text from non-toxic examples.
    """
    final_dicts = fold_dicts[NUM_FOLDS]
    widths = sorted(fold_dicts[NUM_FOLDS].toxic)
    configs = [
        FlaggingConfig(tuple(widths[: last_index + 1]), threshold)
        for last_index in range(len(widths))
        for threshold in THRESHOLDS
    ]
    columns = ["flagging", "label", "words", "flagged", "peak", "weight"]

    def compute_flag_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, limit=NUM_FOLDS * _SCORING_BATCH_BYTES):
            folds, classes = (batch[name].to_numpy() for name in ("fold", "label"))
            for fold, label in product(range(NUM_FOLDS), (0, 1)):
                held_out = batch.filter((folds == fold) & (classes == label))
                dictionaries = (
                    fold_dicts[fold]
                    if label
                    else replace(fold_dicts[fold], toxic=final_dicts.toxic)
                )
                labels = held_out["label"].cast(pa.int64())
                for config_id, flag_counts in enumerate(
                    dictionaries.flags(held_out["text"], configs)
                ):
                    config_ids = np.full(len(held_out), config_id)
                    yield pa.record_batch(
                        [config_ids, labels, *flag_counts.T, held_out["weight"]],
                        columns,
                    )

    example_stats = examples.mapInArrow(
        compute_flag_counts, " long, ".join(columns) + " double"
    )
    aggregated = example_stats.groupBy(*columns[:-1]).sum("weight").toArrow()
    table = np.column_stack(
        aggregated.sort_by([(name, "ascending") for name in columns[:-1]]).columns
    )

    # Fall back to the prior weights when there are too few examples for the flags to predict toxicity.
    candidates = [
        (
            math.inf,
            FlaggingConfig(tuple(widths), THRESHOLDS[len(THRESHOLDS) // 2]),
            _PRIOR_WEIGHTS,
        )
    ]
    for config_id, config in enumerate(configs):
        rows = table[table[:, 0] == config_id]
        training_data = _build_features(rows[:, 2:5]), rows[:, 1], rows[:, 5]
        ridge_penalty = min(
            _RIDGE_PENALTIES, key=partial(marginal_loss, *training_data, _PRIOR_WEIGHTS)
        )
        weights = fit_logistic(*training_data, _PRIOR_WEIGHTS, ridge_penalty)
        penalized_loss = log_loss(*training_data, weights) * (1 + _MIN_GAIN) ** len(
            config.widths
        )
        if rows[:, 3].any() and weights[2:].sum() > 0:
            candidates.append((penalized_loss, config, weights))
    return min(candidates)[1:]


def _build_features(flag_counts: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(flag_counts)), np.log1p(flag_counts / _COUNT_UNITS)]
    )
