"""Test source mixing targets against iterative redistribution, and check sampling invariants."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from buyerscore.llm.mixing import MixConfig, compute_sample_counts, mix_sources
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_physical_plan, session_settings


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        allocations = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped_weights
            if allocations[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | allocations
        capped_targets |= newly_capped


def assert_valid_mix(sample_counts):
    by_source = defaultdict(list)
    for row in sample_counts:
        assert row.size == len(split_words(row.document.text))
        by_source[row.document.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        rows = by_source[source]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in rows)
        sampled_words = sum(row.size * row.copies for row in rows)
        assert abs(sampled_words - target) <= max(row.size for row in rows) / 2 + 1e-6
        epochs = int(target // sizes[source]) if sizes[source] else 0
        assert {row.copies for row in rows} <= {epochs, min(epochs + 1, 2)}


def make_corpus():
    rng = random.Random(1)
    sources = ["hot"] * 5 + ["a", "B", "b", "é", "😀", "￿", "", None]
    return [
        (n, generate_text(n, rng.randrange(60)), "en", rng.choice(sources))
        for n in range(1500)
    ]


def test_sources_meet_targets_regardless_of_partitioning(spark, no_broadcasts):
    sample_counts = compute_sample_counts(documents(spark, make_corpus())).collect()
    assert_valid_mix(sample_counts)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            compute_sample_counts(documents(spark, make_corpus()[::-1]).repartition(5)),
            sample_counts,
        )


def test_sampling_is_proportional_to_quality(spark):
    docs = documents(spark, [(n, f"word{n}") for n in range(9000)])
    quality = F.expr("array(1.0, 4.0, NULL)[doc_id % 3]")
    sampled_rows = mix_sources(docs, MixConfig(budget=0.05), quality).collect()
    group_counts = Counter(row.doc_id % 3 for row in sampled_rows)
    assert (
        len(sampled_rows) == 450
        and group_counts[2] == 0
        and 3 < group_counts[1] / group_counts[0] < 5
    )


def test_markup_lowers_default_quality_score(spark):
    docs = documents(
        spark, [(n, f"a{n} ### $$$" if n % 2 else f"a{n} b c") for n in range(400)]
    )
    group_counts = Counter(
        row.doc_id % 2 for row in mix_sources(docs, MixConfig(budget=0.25)).collect()
    )
    assert group_counts[0] > 5 * group_counts[1]


def test_handles_edge_cases_and_conflicting_columns(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    sample_counts = compute_sample_counts(docs).collect()
    mixed_df = mix_sources(docs)
    assert_valid_mix(sample_counts)
    assert mixed_df.dtypes == docs.dtypes and len(sample_counts) == len(
        make_edge_case_rows()
    )
    assert_same_rows(
        mixed_df, [row.document for row in sample_counts for _ in range(row.copies)]
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [(n or None, generate_text(n, 10)) for n in range(20)] * 2
    copies_by_id = defaultdict(list)
    for row in compute_sample_counts(documents(spark, rows)).collect():
        copies_by_id[row.document.doc_id].append(row.copies)
    assert Counter(map(tuple, copies_by_id.values())) == {(1, 1): 10, (2, 2): 10}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_empty_texts(spark, rows):
    sample_counts = compute_sample_counts(documents(spark, rows)).collect()
    assert [(row.target, row.copies) for row in sample_counts] == [(0.0, 0)] * len(rows)


def test_no_python_runs_on_executors(spark, data_dir):
    plan = get_physical_plan(
        mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert not any(
        name in plan for name in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
