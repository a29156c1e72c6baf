"""Test frequent-line removal and per-document quality metrics against pure-Python references."""

from __future__ import annotations

import random
import re
from collections import Counter

from buyerscore.llm.line_frequency import LineThresholds, remove_frequent_lines
from buyerscore.llm.text_measures import fails_base_rules, text_measures
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_expected_cleaning(rows, limits):
    def normalize(line):
        return " ".join(split_words(re.sub("[0-9]+", "0", line.lower())))

    split_docs = [
        (doc_id, (text or "").split("\n"), host) for doc_id, text, _, host, *_ in rows
    ]
    docs_per_host = Counter(host for *_, host in split_docs)
    doc_frequency = Counter(
        (host, line_key)
        for _, lines, host in split_docs
        for line_key in set(map(normalize, lines))
    )
    for doc_id, lines, host in split_docs:
        max_frequency = max(
            limits.max_documents, limits.max_share * docs_per_host[host]
        )
        retained_lines = [
            line
            for line in lines
            if not normalize(line)
            or doc_frequency[host, normalize(line)] <= max_frequency
        ]
        words_before = len(split_words("\n".join(lines)))
        words_after = len(split_words("\n".join(retained_lines)))
        passes_filter = words_after == words_before or words_after >= max(
            limits.min_words, limits.min_share * words_before
        )
        yield doc_id, "\n".join(retained_lines), len(lines) - len(
            retained_lines
        ), words_before - words_after, passes_filter


def run_cleaning(docs, limits):
    result = remove_frequent_lines(docs, limits=limits)
    return result.select("document.doc_id", *result.columns[1:])


def test_line_frequency_counts_distinct_documents_per_host(spark):
    rows = [
        (1, "Page 1 of 20\nfirst story here", "en", "a"),
        (2, "second story here\n\n  PAGE  7\tof 9\r", "en", "a"),
        (3, "page 3 of 3\nshort", "en", "a"),
        (4, "Page 1 of 20\nPage 2 of 20\nPage 3 of 20", "en", "b"),
    ]
    expected = [
        (1, "first story here", 1, 4, True),
        (2, "second story here\n", 1, 4, True),
        (3, "short", 1, 4, False),
        (4, rows[3][1], 0, 0, True),
    ]
    limits = LineThresholds(max_documents=2, min_words=2)
    assert_same_rows(run_cleaning(documents(spark, rows), limits), expected)


def test_handles_skewed_hosts_and_lines(spark, no_broadcasts):
    rng, rows = random.Random(2), []
    for n in range(900):
        lines = [
            " ".join("abcdefgh"[: rng.randrange(9)]) * rng.randrange(1, 4),
            "all rights",
        ]
        lines += [
            " ".join(rng.choices("pqrstuvw", k=rng.randrange(30))) for _ in range(3)
        ]
        text = "\n".join(rng.sample(lines, rng.randrange(1, 6)))
        rows.append((n, text, "en", rng.choice(["hot", "hot", "hot", "cold", None])))
    limits = LineThresholds(max_documents=3, max_share=0.02)
    assert_same_rows(
        run_cleaning(documents(spark, rows), limits),
        list(compute_expected_cleaning(rows, limits)),
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    limits = LineThresholds(max_documents=1)
    assert_same_rows(
        run_cleaning(docs, limits),
        list(compute_expected_cleaning(make_edge_case_rows(), limits)),
    )
    metrics_df = docs.select(text_measures().alias("measures")).select("measures.*")
    assert_same_rows(
        metrics_df, [compute_expected_metrics(row[1]) for row in make_edge_case_rows()]
    )


def test_line_frequency_counts_duplicate_rows_once_and_includes_null_ids(spark):
    docs = documents(spark, [(1, "menu\nown")] * 3 + [(None, "menu")])
    expected = [(1, "own", 1, 1, True)] * 3 + [(None, "", 1, 1, False)]
    assert_same_rows(
        run_cleaning(docs, LineThresholds(max_documents=1, min_words=1)), expected
    )


def test_base_rules_at_boundary_values(spark):
    unique_words = [f"w{n}" for n in range(50)]
    word_lists = [
        unique_words[:49],
        unique_words,
        unique_words[:25] + ["a"] * 25,
        unique_words[:24] + ["a"] * 26,
    ]
    docs = documents(
        spark, [(n, " ".join(words)) for n, words in enumerate(word_lists)]
    )
    result = docs.select("doc_id", fails_base_rules(text_measures()))
    assert_same_rows(result, [(0, True), (1, False), (2, False), (3, True)])


def test_handles_empty_input(spark):
    docs = documents(spark, []).withColumn("measures", text_measures())
    assert remove_frequent_lines(docs).collect() == []
