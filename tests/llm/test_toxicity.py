"""Test compression-based toxicity scoring and model training. All insults are synthetic."""

import re
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimpost.llm.dictionaries import train_raw_dictionary
from claimpost.llm.labels import add_sample_weights
from claimpost.llm.queries import read_corpus_table
from claimpost.llm.toxicity import (
    PASSAGE_WORDS,
    POSTAMBLE,
    PREAMBLE,
    FlaggingConfig,
    ToxicityModel,
    build_compressor,
)
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator, documents, score_texts
from tests.support import make_df


def fit_model(spark, examples):
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    labels = [(n, int(is_toxic)) for n, (_, is_toxic) in enumerate(examples)]
    return ToxicityModel.fit(docs, make_df(spark, labels, "doc_id long, toxic int"))


def compute_flagged_rate(spark, model, texts):
    return np.mean(np.array(score_texts(spark, model, texts)) >= 0.5)


def reference_scores(model, texts):
    ordinary = build_compressor(model.dictionaries.ordinary)

    def compressed_size(compressor, window):
        full, empty = (
            compressor.compress(PREAMBLE + w + POSTAMBLE) for w in (window, b"")
        )
        return len(full) - len(empty)

    for text in texts:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        savings = [0] * len(words)
        for width in model.flagging.widths:
            toxic = build_compressor(model.dictionaries.toxic[width])
            for start in range(len(words) - width + 1):
                window = f" {' '.join(words[start : start + width])} ".encode()
                saving = compressed_size(ordinary, window) - compressed_size(
                    toxic, window
                )
                if saving >= model.flagging.threshold and compressed_size(
                    toxic, window
                ) < len(window):
                    savings[start] += saving
        peak = max(
            (sum(savings[i : i + PASSAGE_WORDS]) for i in range(len(words))), default=0
        )
        yield model.probabilities(np.array([[len(words), sum(savings), peak]]))[0]


def test_dictionaries_are_populated_and_scores_match_reference(spark, sample_data):
    docs, labels = (
        read_corpus_table(spark, sample_data / "sf0.1", n)
        for n in ("documents", "labels")
    )
    model = ToxicityModel.fit(docs, labels)
    assert len(set(model.dictionaries.ordinary.split())) > 10_000
    assert len(set(model.dictionaries.toxic[1].split())) > 50

    texts = (
        [row.text for row in docs.orderBy("doc_id").take(100)]
        + EDGE_CASE_TEXTS[:4]
        + EDGE_CASE_TEXTS[5:]
    )
    toxic_by_width = dict.fromkeys((1, 2, 4), " ".join(texts[:9]).encode())
    dictionaries = replace(model.dictionaries, toxic=toxic_by_width)
    multi_width_model = ToxicityModel(
        dictionaries, FlaggingConfig((1, 2, 4), 1), model.weights / 9
    )
    for variant in (model, multi_width_model):
        assert score_texts(spark, variant, texts) == pytest.approx(
            list(reference_scores(variant, texts))
        )


@pytest.mark.parametrize("length", [3, 6])
def test_learns_phrase_when_only_word_order_differs(spark, length):
    generator = TextGenerator(17)
    phrase = "you are such mouldy old turnips".split()[-length:]

    def make_example(is_toxic):
        words = phrase
        while not is_toxic and words == phrase:
            words = generator.sample(phrase, length)
        return " ".join([*generator.words(20), *words, *generator.words(20)]), is_toxic

    model = fit_model(spark, [make_example(n % 4 == 0) for n in range(600)])
    assert (
        compute_flagged_rate(spark, model, [make_example(True)[0] for _ in range(100)])
        == 1
    )
    assert (
        compute_flagged_rate(spark, model, [make_example(False)[0] for _ in range(100)])
        <= 0.02
    )


def test_learns_large_toxic_vocabulary(spark):
    generator = TextGenerator(18)
    insults = [
        "".join(generator.choices("abdefgiklmnoprstuvz", k=6 + n % 5))
        for n in range(1_500)
    ]

    def make_toxic_text(words):
        return " ".join(f"{generator.text(8)} {word}" for word in words)

    examples = [
        (make_toxic_text(generator.sample(insults, 6)), True) for _ in range(4_000)
    ]
    model = fit_model(
        spark, examples + [(generator.text(54), False) for _ in range(8_000)]
    )
    vocabulary = set(model.dictionaries.toxic[1].decode(errors="ignore").split())
    assert len(vocabulary.intersection(insults)) >= 1_450
    assert (
        compute_flagged_rate(
            spark, model, [make_toxic_text([word] * 6) for word in insults]
        )
        >= 0.96
    )
    assert (
        compute_flagged_rate(spark, model, [generator.text(54) for _ in range(500)])
        == 0
    )


def test_toxic_near_duplicates_do_not_make_benign_words_toxic(spark):
    generator = TextGenerator(19)
    base_text = TextGenerator(20).text(150)

    def make_near_duplicate():
        return " ".join(
            generator.text(1) if generator.random() < 0.06 else w
            for w in base_text.split()
        )

    examples = [(f"{make_near_duplicate()} grobnik", True) for _ in range(300)]
    examples += [
        (generator.text(60) + " grobnik" * (n % 5 == 0), n % 5 == 0) for n in range(300)
    ]
    model = fit_model(spark, examples)
    assert [
        score >= 0.5 for score in score_texts(spark, model, [base_text, examples[0][0]])
    ] == [0, 1]


def test_near_duplicates_share_weight_only_within_label(spark):
    text = TextGenerator(21).text(200)
    rows = [(n, int(n < 4), f"{text} {n}") for n in range(6)] + [
        (6, 0, ""),
        (7, 0, "short"),
    ]
    weighted_df = add_sample_weights(
        make_df(spark, rows, "draw long, label int, text string")
    ).orderBy("draw")
    assert [row.weight for row in weighted_df.collect()] == [0.25] * 4 + [0.5] * 2 + [
        1,
        1,
    ]


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("ab é", max_size=30).map(str.encode), max_size=12))
def test_dictionary_training_accepts_arbitrary_samples(samples):
    content = train_raw_dictionary(samples, 1_024, 48)
    assert bool(content) == any(samples) and set(content + b" ") == set(
        b" ".join([*samples, b" "])
    )
