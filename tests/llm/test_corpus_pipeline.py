"""Test each corpus pipeline stage on synthetic and edge-case rows, and the pipeline end to end."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from buyerscore.llm.inputs import read_documents
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_byte_bpe import tiktoken_encoding
from tests.llm.test_jaccard_join import brute_force_clusters

PARAMETRIZE_STAGES = pytest.mark.parametrize(
    "stage", [pytest.param(stage, id=name) for name, stage in corpus_pipeline.STAGES]
)


def test_filters_drop_toxic_documents_then_exact_and_near_duplicates(spark, data_dir):
    text = generate_text("original", 200)
    # The insults are synthetic test data.
    toxic_text = f"{generate_text('rude', 300)}. You worthless idiot, you stupid clown. Pathetic trash."
    rows = [
        (1, text),
        (2, text.upper()),
        (3, text),
        (4, f"{text} and so on"),
        (5, toxic_text),
    ]
    docs = documents(spark, [*rows, (6, generate_text("clean", 200))])
    expected_by_stage = [{1, 2, 3, 4, 6}, {3, 4, 6}, {3, 6}]
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES[:3], expected_by_stage, strict=True
    ):
        output_rows = stage(spark, docs, data_dir).collect()
        assert sorted(row.doc_id for row in output_rows) == sorted(expected_ids)
        docs = spark.createDataFrame(output_rows, docs.schema)


@PARAMETRIZE_STAGES
def test_handles_edge_cases_duplicates_and_conflicting_columns(spark, data_dir, stage):
    rows = make_edge_case_rows() * 2 + [
        (None, "no id"),
        (None, None, None, None),
        (3, "same id, other text"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = stage(spark, docs, data_dir)
    output_rows = result.collect()
    if stage is corpus_pipeline.tokenize:
        assert Counter(row.doc_id for row in output_rows) == Counter(
            row[0] for row in rows
        )
    else:
        assert (
            result.dtypes == docs.dtypes
            and output_rows
            and set(output_rows) <= set(docs.collect())
        )
    if stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        assert len({row.doc_id for row in output_rows} - {None}) == len(output_rows)


@PARAMETRIZE_STAGES
def test_handles_empty_input(spark, data_dir, stage):
    assert stage(spark, documents(spark, []), data_dir).collect() == []


def test_pipeline_end_to_end(spark, data_dir):
    texts = {doc.doc_id: doc.text for doc in read_documents(spark, data_dir).collect()}
    toxic_labels = (
        spark.read.parquet(f"{data_dir}/labels.parquet").filter("toxic = 1").collect()
    )
    result = corpus_pipeline.run(spark, data_dir).collect()
    counts_by_id = Counter(row.doc_id for row in result)

    assert set(counts_by_id.values()) == {1, 2} and len(counts_by_id) > 0.6 * len(texts)
    assert sum(label.doc_id in counts_by_id for label in toxic_labels) < 0.2 * len(
        toxic_labels
    )
    assert len({texts[doc_id].encode().lower() for doc_id in counts_by_id}) == len(
        counts_by_id
    )
    assert not any(
        degree
        for *_, degree in brute_force_clusters([(n, texts[n]) for n in counts_by_id])
    )
    assert all(
        row.ids == tiktoken_encoding().encode_ordinary(texts[row.doc_id])
        for row in result
    )
