"""Test byte-level and passage-level substring deduplication against a brute-force reference."""

from __future__ import annotations

import os
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from buyerscore.llm.burrows_wheeler import build_bounded_lcp_array, build_suffix_array
from buyerscore.llm.substring_dedup import remove_repeated_passages
from buyerscore.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan, session_settings


def brute_force_remove_repeats(rows, tokenize, length, within_documents):
    """Map each doc_id to its token count, removed spans and retained tokens."""
    seen_ngrams, results = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: row[0]):
        tokens = tokenize(text)
        removed_mask, doc_ngrams = [False] * len(tokens), set()
        for start in range(len(tokens) - length + 1):
            ngram = tokens[start : start + length]
            if ngram in seen_ngrams or (within_documents and ngram in doc_ngrams):
                removed_mask[start : start + length] = [True] * length
            doc_ngrams.add(ngram)
        seen_ngrams |= doc_ngrams
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed_mask.__getitem__)
            if is_removed
        ]
        retained = [
            token
            for token, is_removed in zip(tokens, removed_mask, strict=True)
            if not is_removed
        ]
        results[doc_id] = len(tokens), [(run[0], run[-1] + 1) for run in runs], retained
    return results


def expected_bytes(rows, length=100):
    results = brute_force_remove_repeats(
        rows, lambda text: (text or "").encode(), length, within_documents=True
    )
    return {
        doc_id: (size, spans, bytes(retained))
        for doc_id, (size, spans, retained) in results.items()
    }


def expected_passages(rows, length=13):
    results = brute_force_remove_repeats(
        rows, lambda text: tuple(split_words(text)), length, within_documents=False
    )
    return {
        doc_id: (size, spans, " ".join(retained))
        for doc_id, (size, spans, retained) in results.items()
    }


def collect_results(df):
    rows = df.collect()
    results = {
        row[0]: (row[1], list(map(tuple, row.removed)), row.kept) for row in rows
    }
    assert len(results) == len(rows)
    return results


def generate_overlapping_docs(seed):
    """Generate documents from a small vocabulary that share passages at arbitrary offsets."""
    rng = random.Random(seed)
    word_lists = [generate_text(seed, 200, 6).split()]
    for doc_index in range(120):
        words = []
        for part in range(rng.randrange(5)):
            source = rng.choice(word_lists)
            start = rng.randrange(len(source) + 1)
            words += source[start : start + rng.randrange(60)]
            words += generate_text(
                f"{seed} {doc_index} {part}", rng.randrange(12), 6
            ).split()
        word_lists.append(words)
    ids = rng.sample(range(1000), len(word_lists))
    separators = [" "] * 60 + ["\n", "\t ", " é"]
    texts = [
        "".join(word + rng.choice(separators) for word in words) for words in word_lists
    ]
    return list(zip(ids, texts, strict=True))


PARAMETRIZE_REMOVAL_METHODS = pytest.mark.parametrize(
    ("remove", "expected"),
    [
        (remove_repeated_bytes, expected_bytes),
        (remove_repeated_passages, expected_passages),
    ],
)


@given(st.lists(st.sampled_from([1, 2, 2, 2, 257]), max_size=80), st.integers(1, 30))
def test_suffix_and_lcp_arrays_match_brute_force(symbols, max_lcp):
    sequence = [*symbols, 0]
    suffix_array = sorted(range(len(sequence)), key=lambda start: sequence[start:])
    symbol_array = np.array(sequence, np.uint16)
    assert build_suffix_array(symbol_array).tolist() == suffix_array
    adjacent_pairs = zip(suffix_array, suffix_array[1:])
    lcp_lengths = [
        len(os.path.commonprefix([sequence[a:], sequence[b:]]))
        for a, b in adjacent_pairs
    ]
    actual = build_bounded_lcp_array(symbol_array[np.array(suffix_array) - 1], max_lcp)
    assert actual.tolist() == [0, *(min(length, max_lcp) for length in lcp_lengths)]


@pytest.mark.parametrize(("length", "crowd"), [(100, 1024), (100, 3), (17, 8), (1, 1)])
def test_removes_repeated_bytes(spark, length, crowd):
    rows = generate_overlapping_docs(length + crowd)
    result = remove_repeated_bytes(
        documents(spark, rows), length, crowd, shard_bytes=2000
    )
    assert collect_results(result) == expected_bytes(rows, length)


@pytest.mark.parametrize(("length", "crowd"), [(13, 8192), (13, 3), (8, 8), (1, 1)])
def test_removes_repeated_passages(spark, length, crowd):
    rows = generate_overlapping_docs(length + crowd)
    result = remove_repeated_passages(
        documents(spark, rows), length, crowd, shard_bytes=2000
    )
    assert collect_results(result) == expected_passages(rows, length)


def test_removes_only_repeats_that_reach_min_length(spark):
    text = generate_text("shared", 40)
    rows = [(1, text), (2, f"<{text[7:106]}>"), (3, f"[{text[9:109]}]"), (4, "a" * 101)]
    actual = collect_results(remove_repeated_bytes(documents(spark, rows)))
    assert [actual[doc_id][1] for doc_id in (1, 2, 3, 4)] == [
        [],
        [],
        [(1, 101)],
        [(1, 101)],
    ]


def test_extends_match_against_every_block_occurrence(spark):
    block = generate_text("block", 7)
    tail = generate_text("tail", 6)
    rows = [
        (1, f"{block} {generate_text(1, 9)}"),
        (2, f"{block} {tail}"),
        (3, f"x y {block}\n{tail} z"),
    ]
    actual = collect_results(remove_repeated_passages(documents(spark, rows)))
    assert actual[2][1] == [] and actual[3] == (16, [(2, 15)], "x y z")


def test_removes_all_or_no_occurrences_of_a_passage_within_a_document(spark):
    repeated_passage = f"{generate_text('refrain', 23)} " * 9
    rows = [(n, f"{generate_text(n, n)} {repeated_passage}") for n in range(12)]
    assert collect_results(
        remove_repeated_passages(documents(spark, rows))
    ) == expected_passages(rows)


@PARAMETRIZE_REMOVAL_METHODS
def test_handles_groups_spanning_arrow_batches(spark, remove, expected):
    rows = generate_overlapping_docs("batches")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert collect_results(remove(documents(spark, rows))) == expected(rows)


@PARAMETRIZE_REMOVAL_METHODS
def test_handles_edge_cases_and_conflicting_columns(spark, remove, expected):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    assert collect_results(remove(docs)) == expected(make_edge_case_rows())


@PARAMETRIZE_REMOVAL_METHODS
def test_handles_skew_from_duplicates_and_shared_phrases(spark, remove, expected):
    duplicate_text = generate_text("copy", 50)
    phrase = generate_text("phrase", 19)
    templates = [duplicate_text, f"{{}} {phrase} {{}}", "{} {}"]
    rows = [
        (n, templates[n % 3].format(generate_text(n, 20), generate_text(n + 0.5, 20)))
        for n in range(900)
    ]
    assert collect_results(remove(documents(spark, rows), crowd=16)) == expected(rows)


@PARAMETRIZE_REMOVAL_METHODS
def test_handles_empty_input(spark, remove, expected):
    assert collect_results(remove(documents(spark, []))) == expected([])


def test_handles_duplicate_rows_and_null_ids(spark):
    text = generate_text("twice", 40)
    docs = documents(spark, [(1, text), (1, text), (None, text), (None, None)])

    def collect_retained_lengths(df):
        return sorted((row.doc_id or 0, len(row.kept)) for row in df.collect())

    assert collect_retained_lengths(remove_repeated_bytes(docs)) == [
        (0, 0),
        (0, 0),
        (1, 0),
        (1, len(text)),
    ]
    assert collect_retained_lengths(remove_repeated_passages(docs)) == [
        (0, 0),
        (0, 0),
        (1, len(text)),
        (1, len(text)),
    ]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_reuses_shuffle_to_scan_input_once(spark, data_dir, remove):
    result = remove(spark.read.parquet(f"{data_dir}/documents.parquet"))
    result.collect()
    assert (
        get_physical_plan(result).partition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )
