"""Test the predefined corpus queries on full tables."""

from __future__ import annotations

import re
import zlib

import duckdb
import numpy as np
import pytest

from buyerscore.llm import queries
from buyerscore.llm.inputs import read_documents
from tests.llm.corpora import sha256, split_words
from tests.llm.test_byte_bpe import tiktoken_encoding
from tests.llm.test_quality_rules import compute_expected_metrics
from tests.llm.test_repeat_removal import expected_bytes
from tests.support import assert_same_rows, collect_by_key, get_query_sql


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return read_documents(spark, data_dir).collect()


@pytest.fixture(scope="module")
def labels(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/labels.parquet").collect()


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.repeated_passages, queries.near_copies]
)
def test_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(get_query_sql(query))
        result = query(spark, data_dir)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def test_secret_spans(spark, data_dir, docs):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_pattern), 2, 8),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
        ("hex", re.compile("[0-9a-f]+"), 0, 32),
    ]
    actual = collect_by_key(queries.secret_spans(spark, data_dir))
    for doc in docs:
        matches_by_kind = [
            [
                (m.start(), kind, m.end())
                for m in pattern.finditer(doc.text)
                if len(m[group]) >= min_length
            ]
            for kind, pattern, group, min_length in rules
        ]
        base_spans = [
            f"{kind}:{start}:{end}"
            for start, kind, end in sorted(sum(matches_by_kind, []))
        ]
        assert actual[doc.doc_id][1:5] == (
            *map(len, matches_by_kind),
            sha256(",".join(base_spans)),
        )
        assert set(base_spans) <= set(actual[doc.doc_id].spans.split(","))
    assert sum(row.n_inferred for row in actual.values()) < sum(
        row.n_hex for row in actual.values()
    )


def test_repeated_bytes(spark, data_dir, docs):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(removed_spans),
            sha256(retained_bytes),
        )
        for doc_id, (size, removed_spans, retained_bytes) in expected_bytes(
            docs
        ).items()
    ]
    assert_same_rows(queries.repeated_bytes(spark, data_dir), expected)


def test_languages(spark, data_dir, docs):
    predictions = collect_by_key(queries.languages(spark, data_dir))
    assert all(
        predictions[doc.doc_id].held_out == (assign_fold(doc.doc_id, 3) == 1)
        for doc in docs
    )
    held_out = [doc for doc in docs if predictions[doc.doc_id].held_out]
    assert (
        np.mean([predictions[doc.doc_id].lang_pred == doc.lang for doc in held_out])
        > 0.98
    )


def test_source_mix(spark, data_dir, docs):
    actual = collect_by_key(queries.source_mix(spark, data_dir))
    total_words = sum(len(split_words(doc.text)) for doc in docs)
    assert sum(row.taken for row in actual.values()) == pytest.approx(
        1.5 * total_words, rel=0.01
    )
    assert len(actual) == len(docs) and all(
        row.taken <= 2 * row.size for row in actual.values()
    )


def test_quality_verdicts(spark, data_dir, docs, labels):
    actual = collect_by_key(queries.quality_verdicts(spark, data_dir))
    assert all(
        actual[doc.doc_id][1:6] == compute_expected_metrics(doc.text) for doc in docs
    )
    high_quality_rows = [actual[label.doc_id] for label in labels if label.quality]
    assert (
        np.mean([row.kept for row in high_quality_rows if not row.base_failed]) > 0.99
    )
    assert not any(row.kept and row.base_failed for row in actual.values())


def test_toxicity_scores(spark, data_dir, labels):
    predictions = collect_by_key(queries.toxicity_scores(spark, data_dir))
    assert all(
        row.held_out == (assign_fold(doc_id, 5) == 0)
        for doc_id, row in predictions.items()
    )
    held_out = [label for label in labels if predictions[label.doc_id].held_out]
    assert (
        np.mean(
            [predictions[label.doc_id].predicted == label.toxic for label in held_out]
        )
        > 0.95
    )


def test_no_leakage_from_held_out_labels_or_sources(spark, data_dir, tmp_path):
    for table, select_exprs in {
        "documents": ["text", "IF(crc32(string(doc_id)) % 3 = 1, 'zz', lang) AS lang"],
        "labels": ["IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"],
    }.items():
        modified_df = spark.read.parquet(f"{data_dir}/{table}.parquet").selectExpr(
            "doc_id", *select_exprs
        )
        modified_df.repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    for query in queries.languages, queries.toxicity_scores:
        assert_same_rows(query(spark, str(tmp_path)), query(spark, data_dir))


def test_token_round_trip(spark, data_dir, docs):
    encoded = [(doc, tiktoken_encoding().encode_ordinary(doc.text)) for doc in docs]
    expected = [
        (
            doc.doc_id,
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(doc.text),
        )
        for doc, token_ids in encoded
    ]
    assert_same_rows(queries.token_round_trip(spark, data_dir), expected)
