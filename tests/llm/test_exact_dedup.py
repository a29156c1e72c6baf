"""Test exact deduplication with the extendible hash index against a dict-based reference."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from buyerscore.llm.exact_dedup import BucketDirectory, HashIndex, find_exact_duplicates
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    sha256,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    return [
        (doc_id, max(ids), len(ids), doc_id == max(ids), sha256(text))
        for text, ids in groups.items()
        for doc_id in ids
    ]


def make_corpus(ids):
    """Build a skewed, mixed-case corpus: a third of rows share a text, many others occur twice."""
    texts = {n: generate_text("hot" if n % 3 == 0 else n % 400, 30) for n in ids}
    return [(n, text.upper() if n % 2 else text) for n, text in texts.items()]


def test_case_folding_is_ascii_only(spark):
    rows = [(1, "Éa"), (2, "éa"), (3, "ÉA"), (4, "Éa "), (5, None), (6, "")]
    canonical_ids = {
        row.doc_id: row.keep_id
        for row in find_exact_duplicates(documents(spark, rows)).collect()
    }
    assert canonical_ids == {1: 3, 2: 2, 3: 3, 4: 4, 5: 6, 6: 6}


@pytest.mark.parametrize("hash_bits", [63, 3, 0])
def test_bucket_splits_and_hash_collisions_do_not_affect_results(
    spark, tmp_path, hash_bits
):
    rows = make_corpus(range(900))
    index = HashIndex(spark, str(tmp_path), bucket_bytes=5000, hash_bits=hash_bits)
    assert_same_rows(index.insert(documents(spark, rows)), brute_force_dedup(rows))
    assert min(4, hash_bits) <= index.directory.depth <= hash_bits


def test_handles_hot_key_across_partitions(spark, no_broadcasts):
    rows = make_corpus(range(900))
    assert_same_rows(
        find_exact_duplicates(documents(spark, rows).repartition(11)),
        brute_force_dedup(rows),
    )


def test_directory_doubles_only_when_splitting_a_bucket_at_global_depth():
    directory = BucketDirectory(np.zeros(1, np.int8)).split([0b1]).split([0b10])
    assert directory.local_depths.tolist() == [2, 2, 1, 1]
    assert directory.buckets(np.arange(4)).tolist() == [0b100, 0b101, 0b11, 0b11]
    assert directory.split([0b11]).local_depths.tolist() == [2, 2, 2, 2]


def test_reopened_index_grows_and_rewrites_only_affected_buckets(spark, tmp_path):
    first_batch = make_corpus(range(200))
    second_batch = make_corpus(range(200, 900))
    third_batch = make_corpus([900])
    for batch in first_batch, second_batch:
        index = HashIndex(spark, str(tmp_path), bucket_bytes=5000)
        result = index.insert(documents(spark, batch))
    assert_same_rows(
        result,
        [row for row in brute_force_dedup(first_batch + second_batch) if row[0] >= 200],
    )

    pages_before = dict(index.pages)
    index.insert(documents(spark, third_batch))
    assert len(pages_before.items() - index.pages.items()) == 1
    expected_entries = {
        (row[4], row[1], row[2])
        for row in brute_force_dedup(first_batch + second_batch + third_batch)
    }
    assert_same_rows(index.entries().drop("text"), list(expected_entries))


def test_handles_edge_cases_and_conflicting_columns(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    assert_same_rows(
        find_exact_duplicates(docs), brute_force_dedup(make_edge_case_rows())
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (None, "A"), (None, "b"), (None, "b")])
    expected = (
        [(1, 1, 3, True)] * 2 + [(None, 1, 3, False)] + [(None, None, 2, False)] * 2
    )
    assert_same_rows(find_exact_duplicates(docs).drop("text_sha256"), expected)


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
