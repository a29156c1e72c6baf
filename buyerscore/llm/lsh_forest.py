"""Word shingles, their MinHash signatures, and a forest of prefix tries over the signatures.

See Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (WWW 2005).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
from xxhash import xxh3_64_intdigest

from buyerscore.llm.arrays import run_start_mask, rolling_hash, mix64, concat_ranges
from buyerscore.llm.texts import Words

_SHINGLE_BATCH_SIZE = 1024


def compute_shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A text with fewer words, including an empty one, yields a single shingle of all its words.
    """
    word_hashes = words.hashes()
    shingles = mix64(rolling_hash(word_hashes, width))
    shingle_sets = []
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start < width:
            shingle_sets.append(
                np.array(
                    [xxh3_64_intdigest(word_hashes[start:stop].tobytes())], np.uint64
                )
            )
        else:
            sorted_shingles = np.sort(shingles[start : stop - width + 1])
            shingle_sets.append(sorted_shingles[run_start_mask(sorted_shingles)])
    return shingle_sets


@dataclass(frozen=True)
class LshForest:
    """An LSH forest of ``trees`` tries with ``depth`` levels, each branching on one MinHash value.

    A search finds a pair with similarity ``threshold`` with probability at least ``recall``. More
    similar pairs are found with higher probability.
    """

    threshold: float = 0.8
    recall: float = 0.99999
    trees: int = 32
    depth: int = 8

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and self.trees > 0 and self.depth > 0):
            raise ValueError("a forest needs a threshold in (0, 1], a tree and a level")
        if self.recall_at(1) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall}"
            )

    def threshold_ratio(self) -> tuple[int, int]:
        """Return the threshold as an integer ratio, so rounding never drops a boundary pair."""
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    def recall_at(self, prefix_len: int) -> float:
        """Return the probability that a pair at the threshold shares such a prefix in any tree."""
        return 1 - (1 - self.threshold**prefix_len) ** self.trees

    def top_nodes(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return the 64-bit id of the shallowest node a search may reach, per set and tree."""
        num_levels = max(
            n for n in range(1, self.depth + 1) if self.recall_at(n) >= self.recall
        )
        node_ids = mix64(np.arange(self.trees))
        for level_hashes in self._signatures(shingle_sets, num_levels):
            node_ids = mix64(node_ids + level_hashes)
        return node_ids

    def labels(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return the tree index followed by the root-to-leaf path, per set and tree."""
        labels = np.empty((len(shingle_sets), self.trees, 1 + self.depth), ">u4")
        labels[..., 0] = np.arange(self.trees)
        labels[..., 1:] = np.moveaxis(self._signatures(shingle_sets, self.depth), 0, -1)
        return labels

    def _signatures(
        self, shingle_sets: Sequence[np.ndarray], num_levels: int
    ) -> np.ndarray:
        """Compute MinHash values, indexed by level, set and tree."""
        permutations = (
            mix64(np.arange(num_levels * self.trees)).astype(np.uint32)[:, None] | 1
        )
        signatures = np.full(
            (len(shingle_sets), len(permutations)), 0xFFFFFFFF, np.uint32
        )
        for signature, shingles in zip(signatures, shingle_sets, strict=True):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
                np.minimum(signature, (permutations * batch).min(axis=1), out=signature)
        return signatures.reshape(len(shingle_sets), num_levels, self.trees).swapaxes(
            0, 1
        )


class Tries:
    """Prefix tries stored as one sorted array of labels, where each node is a contiguous range."""

    def __init__(self, forest: LshForest, labels: np.ndarray) -> None:
        order = np.argsort(_to_byte_strings(labels))
        self._forest = forest
        self._labels = _to_byte_strings(labels)[order]
        self._members = order // forest.trees

    def candidates(self, labels: np.ndarray, eligible: np.ndarray) -> np.ndarray:
        """Return the eligible members that share a prefix with ``labels`` in any tree.

        The matched prefix is shortened one level at a time, until the target recall is reached or
        all eligible members have been found.
        """
        forest, unmatched = self._forest, eligible.copy()
        lower_bounds = labels.copy()
        upper_bounds = labels.copy()
        for prefix_len in range(forest.depth, 0, -1):
            lower_bounds[:, 1 + prefix_len :], upper_bounds[:, 1 + prefix_len :] = (
                0,
                0xFFFFFFFF,
            )
            starts = self._labels.searchsorted(_to_byte_strings(lower_bounds))
            stops = self._labels.searchsorted(_to_byte_strings(upper_bounds), "right")
            unmatched[self._members[concat_ranges(starts, stops)]] = False
            if not unmatched.any() or forest.recall_at(prefix_len) >= forest.recall:
                break
        return np.flatnonzero(eligible & ~unmatched)


def _to_byte_strings(labels: np.ndarray) -> np.ndarray:
    """View labels as byte strings that sort in path order."""
    return labels.view(f"S{labels.shape[-1] * labels.itemsize}").ravel()
