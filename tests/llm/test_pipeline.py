"""Tests for each corpus pipeline stage on a corpus with injected cases. The toxic terms are made up."""

from itertools import pairwise
from pathlib import Path

import pytest

from corpus_pipeline import STAGES, run, without_near_copies
from tests.llm.support import TextGenerator, documents, make_edge_case_docs
from tests.support import as_multiset, make_df

TOXIC_DOC_IDS = set(range(0, 200, 6))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    text_gen = TextGenerator(13)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    toxic_phrase = " grobnik snarfle "
    benchmark_text = text_gen.text(30)
    long_text = text_gen.text(4_000)
    texts = [
        (toxic_phrase if n in TOXIC_DOC_IDS else " ").join(map(text_gen.text, [30] * 4))
        for n in range(200)
    ]
    texts += [
        texts[1],
        long_text,
        f"{long_text} more",
        f"{text_gen.text(99)} {benchmark_text}",
    ]
    labels = [(n, int(n in TOXIC_DOC_IDS)) for n in range(150)]
    tables = {
        "documents": documents(spark, [*enumerate(texts), *make_edge_case_docs()]),
        "labels": make_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": make_df(spark, [(1, benchmark_text)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_stages_drop_expected_rows_and_interrupted_run_resumes(
    spark, data_dir, out_dir, monkeypatch
):
    started_stages, stage_inputs = [], {}

    def instrument_stage(name, stage):
        def wrapper(spark, docs, sf_dir):
            started_stages.append(name)
            stage_inputs[name] = docs.collect()
            if len(started_stages) == 4:
                raise OSError("the run was stopped")
            return stage(spark, docs, sf_dir)

        return name, wrapper

    stage_names = [name for name, _ in STAGES]
    monkeypatch.setattr(
        "corpus_pipeline.STAGES", [instrument_stage(*entry) for entry in STAGES]
    )
    with pytest.raises(OSError, match="stopped"):
        run(spark, data_dir, out_dir)
    encoded = run(spark, data_dir, out_dir).collect()
    assert as_multiset(run(spark, data_dir, out_dir)) == as_multiset(encoded)
    assert started_stages == stage_names[:4] + stage_names[3:] and all(
        row.round_trip for row in encoded
    )
    assert sorted(
        path.name[0] for path in Path(out_dir).iterdir() if path.is_dir()
    ) == ["3", "5"]
    with pytest.raises(ValueError, match="holds a run on"):
        run(spark, f"{data_dir}/.", out_dir)

    ids = [
        as_multiset(row[:1] for row in rows)
        for rows in [*stage_inputs.values(), encoded]
    ]
    dropped_by_stage = [
        TOXIC_DOC_IDS,
        [1, -5, 1_000, None, None],
        [202, 1_002],
        [203],
        [],
    ]
    assert [
        after + as_multiset(zip(dropped_ids))
        for after, dropped_ids in zip(ids[1:], dropped_by_stage)
    ] == ids[:-1]
    for before, after in pairwise(stage_inputs.values()):
        assert after[0].__fields__ == before[0].__fields__ and as_multiset(
            after
        ) <= as_multiset(before)


def test_near_dedup_keeps_one_row_when_ids_are_duplicated(spark, data_dir):
    docs = documents(
        spark, [(1, "a b"), (1, "a b"), (1, "A B"), (None, "c"), (None, "c")]
    )
    assert as_multiset(
        without_near_copies(spark, docs, data_dir).select("doc_id")
    ) == as_multiset([(1,), (None,)])


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES])
def test_stage_handles_empty_input(spark, data_dir, stage):
    assert stage(spark, documents(spark, []), data_dir).collect() == []
