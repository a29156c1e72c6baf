"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from buyerscore.llm.jaccard_join import jaccard_join
from buyerscore.llm.lsh_forest import LshForest, Tries
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, count_shuffled_rows


def brute_force_clusters(rows):
    """Return (doc_id, cluster ID, degree) for each document in the similarity graph."""
    shingles = {}
    for doc_id, text, *_ in rows:
        words = split_words(text)
        shingles[doc_id] = {
            " ".join(words[n : n + 5]) for n in range(max(1, len(words) - 4))
        }
    degrees = dict.fromkeys(shingles, 0)
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if b not in clusters[a]:
                merged = clusters[a] | clusters[b]
                clusters.update(dict.fromkeys(merged, merged))
    return [(doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in shingles]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def generate_near_duplicates(seed):
    """Generate duplicates and edit chains above and below the similarity threshold.

    A third of the documents derive from the same text, to simulate skew.
    """
    rng = random.Random(seed)
    hot_text = generate_text("hot", 150)
    texts = [apply_random_edits(hot_text, rng.randrange(5), rng) for _ in range(150)]
    for group_id in range(50):
        variants = [generate_text(group_id, rng.randrange(5, 300))]
        for _ in range(5):
            variants.append(
                apply_random_edits(rng.choice(variants), rng.randrange(4), rng)
            )
        texts += variants
    return list(zip(rng.sample(range(10_000), len(texts)), texts, strict=True))


@pytest.mark.parametrize("tile_size", [256, 20, 4])
def test_counts_each_matching_pair_once(spark, no_broadcasts, tile_size):
    rows = generate_near_duplicates(tile_size)
    assert_same_rows(
        jaccard_join(documents(spark, rows), tile_size=tile_size),
        brute_force_clusters(rows),
    )


def test_shuffle_volume_scales_linearly_with_dense_cluster_size(spark):
    def measure_shuffle(cluster_size):
        docs = documents(
            spark,
            [(n, f"{generate_text('page', 80)} visit{n}") for n in range(cluster_size)],
        )
        expected = [(n, 0, cluster_size - 1) for n in range(cluster_size)]
        run_join = partial(jaccard_join, docs, tile_size=8)
        return count_shuffled_rows(
            spark, lambda: assert_same_rows(run_join(), expected)
        )

    assert measure_shuffle(4000) < 11 * measure_shuffle(400)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(104)]
    rows = [(1, " ".join(words)), (2, "\n".join(words[:84])), (3, " ".join(words[21:]))]
    assert_same_rows(
        jaccard_join(documents(spark, rows)), [(1, 1, 1), (2, 1, 1), (3, 3, 0)]
    )


@pytest.mark.parametrize("target", [0.5, 0.9, 0.99])
def test_lsh_search_reaches_target_recall(target):
    forest = LshForest(recall=target, trees=4)
    num_pairs = 600
    shingle_hashes = np.random.default_rng(0).integers(
        0, 2**63, (num_pairs, 100), np.uint64
    )
    tries = Tries(forest, forest.labels(shingle_hashes[:, :90]))
    eligible_mask = np.ones(num_pairs, bool)
    results = [
        tries.candidates(labels, eligible_mask)
        for labels in forest.labels(shingle_hashes[:, 10:])
    ]
    recall = np.mean(
        [match_index in candidates for match_index, candidates in enumerate(results)]
    )
    assert target - 0.04 <= recall <= target + 0.1
    assert sum(map(len, results)) < 1.2 * num_pairs


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(trees=2)


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [*make_edge_case_rows(), (11, generate_text("long", 59_000))]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(jaccard_join(docs), brute_force_clusters(rows))


def test_handles_duplicate_rows_and_null_ids(spark):
    text = generate_text(0, 100)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (2, f"{text} other"),
        (None, text),
    ]
    assert_same_rows(jaccard_join(documents(spark, rows)), [(1, 1, 1), (2, 1, 1)])


def test_handles_empty_input(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
