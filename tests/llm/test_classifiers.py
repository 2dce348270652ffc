"""Test the quality and toxicity classifiers on held-out documents and edge cases."""

import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from claimpost.llm.labels import sample_training_examples
from claimpost.llm.quality import QualityModel, TrainingConfig
from claimpost.llm.queries import read_corpus_table, quality_scores, toxicity_scores
from claimpost.llm.toxicity import ToxicityModel
from tests.llm.support import TextGenerator, documents, make_edge_case_docs, score_texts
from tests.support import as_multiset, make_df

LABELS_SCHEMA = "doc_id long, quality int, toxic int"

# Synthetic words used as stand-ins for insults.
INSULTS = ["grobnik", "snarfle", "vexwort", "dullop"]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_toxic_text(text_gen, word_count):
    words = text_gen.words(word_count) + text_gen.choices(INSULTS, k=4)
    return " ".join(text_gen.sample(words, len(words)))


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents and labels, with the held-out labels deliberately inverted."""
    text_gen = TextGenerator(12)
    rows = []
    labels = [(None, 1, 1), (1_000, None, None), (1_003, 7, -1), (5_000, 1, 1)]
    for n in range(400):
        is_low_quality, is_toxic = n % 4 == 0, n % 7 == 0
        text = (
            make_toxic_text(text_gen, 80)
            if is_toxic
            else text_gen.text(text_gen.choice([30, 80, 600]))
        )
        rows.append((n, text.replace(" ", " $$ ") if is_low_quality else text))
        labels += [
            (n, int(is_low_quality == is_held_out(n)), int(is_toxic != is_held_out(n)))
        ] * 2
    return documents(spark, rows + make_edge_case_docs()), make_df(
        spark, labels, LABELS_SCHEMA
    )


def test_training_sample_is_capped_and_excludes_held_out_docs(corpus):
    docs, labels = corpus
    training_texts = {row.text for row in docs.collect() if not is_held_out(row.doc_id)}
    examples, count = sample_training_examples(docs, labels, "toxic", 50)
    assert count == 50 and {row.text for row in examples.collect()} <= training_texts
    assert as_multiset(
        sample_training_examples(docs.repartition(7), labels, "toxic", 50)[0]
    ) == as_multiset(examples)


def test_sharded_training_learns_sparse_quality_model(spark, corpus):
    model = QualityModel.fit(*corpus, training=TrainingConfig(shard_examples=100))
    clean_text = TextGenerator(12).text(100)
    texts = [
        clean_text,
        clean_text * 3_000,
        clean_text.replace(" ", " $$ "),
        *(text for _, text in make_edge_case_docs()),
    ]
    clean_score, long_score, noisy_score, *edge_scores = score_texts(
        spark, model, texts
    )
    assert min(clean_score, long_score) > 0.8 and noisy_score < 0.2
    assert (
        all(0 <= score <= 1 for score in edge_scores)
        and edge_scores[0] == edge_scores[1]
    )
    assert len(model.weights) < 1_000


def test_quality_model_matches_reference_ftrl(spark, corpus):
    config = TrainingConfig(max_examples=60, shard_examples=30, feature_bits=12)
    examples = sorted(sample_training_examples(*corpus, "quality", 60)[0].collect())

    def vectorize(text):
        features, values, _ = next(config.vectors(pa.array([text])))
        return list(zip(features.tolist(), values.tolist()))

    def compute_weight(state, feature):
        z = state["z", feature]
        squared_grad_sum = state["n", feature]
        inverse_lr = (config.beta + math.sqrt(squared_grad_sum)) / config.alpha
        return -math.copysign(max(abs(z) - config.l1, 0), z) / (inverse_lr + config.l2)

    def predict(state, text):
        return 1 / (
            1
            + math.exp(
                -sum(
                    compute_weight(state, feature) * x for feature, x in vectorize(text)
                )
            )
        )

    global_state = Counter()
    for _ in range(config.epochs):
        shards = [global_state.copy(), global_state.copy()]
        for sample_key, label, text in examples * config.passes:
            state = shards[sample_key % 2]
            error = predict(state, text) - label
            for feature, x in vectorize(text):
                old_n = state["n", feature]
                new_n = state["n", feature] + (error * x) ** 2
                sigma = (math.sqrt(new_n) - math.sqrt(old_n)) / config.alpha
                state["z", feature] += error * x - sigma * compute_weight(
                    state, feature
                )
                state["n", feature] = new_n
        global_state = Counter(
            {key: sum(s[key] for s in shards) / 2 for key in {*shards[0], *shards[1]}}
        )

    texts = [row.text or "" for row in corpus[0].collect()]
    actual = score_texts(spark, QualityModel.fit(*corpus, training=config), texts)
    assert actual == pytest.approx(
        [predict(global_state, text) for text in texts], abs=1e-4
    )


def test_features_are_l2_normalized_unigram_and_bigram_counts():
    words = "to be , or not to be ditto !!".split()
    counts = Counter(words + list(zip(words, words[1:]))).values()
    _, values, _ = next(
        TrainingConfig().vectors(pa.array(["to be, or not to be be!!"]))
    )
    assert sorted(values) == pytest.approx(
        sorted([1, *(n / math.hypot(*counts) for n in counts)])
    )


def test_fit_and_score_handle_empty_input(spark, corpus):
    empty_df = documents(spark, [])
    for model_type in (QualityModel, ToxicityModel):
        assert (
            empty_df.select(
                model_type.fit(empty_df, corpus[1]).score(empty_df.text)
            ).collect()
            == []
        )


def test_detects_toxic_passages_at_any_position(spark, corpus):
    model = ToxicityModel.fit(*corpus)
    text_gen = TextGenerator(12)
    toxic = [make_toxic_text(text_gen, 60), make_toxic_text(text_gen, 60).upper()]
    toxic.append(text_gen.text(3_000) + f" {make_toxic_text(text_gen, 50)}" * 3)
    benign = [
        text_gen.text(80),
        text_gen.text(300_000),
        *(text for _, text in make_edge_case_docs()),
    ]
    assert min(score_texts(spark, model, toxic)) >= 0.5
    assert 0 <= min(scores := score_texts(spark, model, benign)) and max(scores) < 0.5


def test_more_insults_in_one_window_increase_score(spark, corpus):
    model = ToxicityModel.fit(*corpus)
    filler = TextGenerator(12).text(200)
    single_score, multi_score = score_texts(
        spark, model, [" ".join([*INSULTS[:count], filler]) for count in (1, 4)]
    )
    assert single_score < multi_score and multi_score >= 0.5


def test_learns_insult_variants_from_three_examples(spark):
    text_gen = TextGenerator(14)

    def make_variant_text():
        return " ".join(
            f"{text_gen.text(9)} {INSULTS[0]}{text_gen.randrange(999)}"
            for _ in range(6)
        )

    rows = [
        (n, make_variant_text() if n in (1, 2, 3) else text_gen.text(60))
        for n in range(1, 30)
    ]
    labels = make_df(spark, [(n, 1, int(n <= 3)) for n, _ in rows], LABELS_SCHEMA)
    model = ToxicityModel.fit(documents(spark, rows), labels)
    toxic_score, benign_score = score_texts(
        spark, model, [make_variant_text(), text_gen.text(60)]
    )
    assert toxic_score >= 0.5 > benign_score


@pytest.mark.parametrize(
    "labels", [[], [(n, 1, 0) for n in range(9)]], ids=["none", "one class"]
)
def test_insufficient_labels_reject_no_documents(spark, corpus, labels):
    docs = corpus[0]
    labels = make_df(spark, labels, LABELS_SCHEMA)
    assert (
        min(score_texts(spark, QualityModel.fit(docs, labels), ["some text", None]))
        >= 0.5
    )
    assert (
        max(score_texts(spark, ToxicityModel.fit(docs, labels), ["some text", None]))
        < 0.5
    )


@pytest.mark.parametrize(
    ("query", "label", "threshold", "floor"),
    [(quality_scores, "quality", 0.3, 0.98), (toxicity_scores, "toxic", 0.5, 0.9)],
)
def test_held_out_accuracy_on_sample_documents(
    spark, sample_data, query, label, threshold, floor
):
    data_dir = str(sample_data / "sf0.1")
    rows = query(spark, data_dir).collect()
    assert len(rows) == read_corpus_table(spark, data_dir).count()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert all(row.predicted == (row.score >= threshold) for row in rows)

    true_labels = dict(
        read_corpus_table(spark, data_dir, "labels").select("doc_id", label).collect()
    )
    confusion = as_multiset(
        (true_labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in true_labels
    )
    for value in (0, 1):
        assert confusion[value, value] >= floor * (
            confusion[value, value] + max(confusion[0, 1], confusion[1, 0])
        )
