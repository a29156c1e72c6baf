"""Removes repeated byte strings, found by interval expansion on Burrows-Wheeler transforms (BWTs).

The BWT of a whole corpus would not fit in one task, so the suffixes are partitioned by content. A
*window* is the first ``min_length`` bytes of a suffix, and its *minimizer* is its k-gram with the
smallest hash. Equal windows have equal minimizers. Consecutive windows with the same minimizer
form a *piece*, and all pieces with the same minimizer are grouped into one BWT.

1. Find the minimizers that occur more than once. No other piece can contain a repeat.
2. A minimizer inside a common phrase is a hot key, with too many distinct pieces for one BWT. Its
   windows are routed individually by their own hash instead.
3. Build BWTs from the pieces and use breadth-first backward extension to find the suffixes that
   share a prefix of ``min_length`` bytes. All but the earliest of them are repeats.
4. Remove the repeated byte ranges from each shard.

Hashes are only used for routing. Removal is based on comparing the actual bytes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from buyerscore.llm.arrays import (
    run_start_mask,
    ranges_to_mask,
    rolling_hash,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
    segment_sums,
    rolling_min,
)
from buyerscore.llm.burrows_wheeler import mark_repeated_substrings
from buyerscore.llm.excerpts import (
    EXCERPTS_SCHEMA,
    ExcerptSearch,
    flag_hot_routes,
    build_repeats_table,
)
from buyerscore.llm.shards import (
    CROWDED,
    INDEXED,
    REPEATED,
    SHARD_BYTES,
    KeyIndex,
    Shard,
    ShardedCorpus,
    KeyOccurrences,
)
from buyerscore.llm.texts import SPANS_TYPE, Texts, binary_array, mask_to_spans

# Number of windows hashed per chunk, sized to keep the arrays in the CPU cache.
_SCAN_CHUNK_SIZE = 1 << 15
# The minimizer never changes in periodic text, so pieces are split at multiples of this value.
_PIECE_GRID = 256


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 100,
    crowd: int = 1024,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also starts at an earlier position.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Substrings are matched against the original input and never span documents. Returns one row per
    input row: ``doc_id``, ``n_bytes``, the ``removed`` spans as byte offsets, and the ``kept``
    bytes. These may begin or end in the middle of a multi-byte character.

    Null text is treated as empty, and other columns are ignored. Rows that share an id are ordered
    by text, so a duplicate row is deduplicated like any other copy. Null ids sort last.

    ``crowd`` is the approximate number of distinct pieces at which a minimizer is treated as a hot
    key and split up. Neither it nor ``shard_bytes`` affects the result.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    corpus = ShardedCorpus(docs, shard_bytes)
    search = ExcerptSearch(partial(_find_repeats, min_length), within_documents=True)
    index = KeyIndex.sized_for(corpus, bytes_per_key=min_length // 12 + 1)
    splitter = _ShardSplitter(min_length, crowd, index, search)

    minimizer_hits = index.hits(corpus, splitter.minimizers)
    window_hits = index.hits_after(corpus, minimizer_hits, splitter.crowded_windows)
    hits = minimizer_hits.withColumn("of_window", F.lit(False)).unionByName(
        window_hits.withColumn("of_window", F.lit(True))
    )
    repeats = search.repeats(corpus.meet(hits, splitter.excerpts, EXCERPTS_SCHEMA))
    return corpus.meet(
        repeats,
        _remove_repeats,
        f"doc_id long, n_bytes long, removed {SPANS_TYPE}, kept binary",
    )


class _Pieces(NamedTuple):
    """Runs of windows: where the first starts, where the one after the last would, and so on."""

    starts: np.ndarray
    stops: np.ndarray
    minimizers: np.ndarray
    has_minimizer_twice: np.ndarray


@dataclass(frozen=True)
class _ShardSplitter:
    """Implements the passes that split a shard into pieces."""

    length: int
    crowd: int
    index: KeyIndex
    search: ExcerptSearch

    def minimizers(self, shard: Shard) -> KeyOccurrences:
        """Return the minimizer and flags of every piece."""
        pieces = _split_by_minimizer(shard.texts, self.length)
        content_hashes = _hash_spans(
            shard.texts, pieces.starts, pieces.stops + self.length - 1
        )
        flags = (
            INDEXED
            | REPEATED * pieces.has_minimizer_twice
            | flag_hot_routes(content_hashes, self.crowd)
        )
        return pieces.minimizers, flags

    def crowded_windows(self, shard: Shard, hits: pa.Table) -> KeyOccurrences:
        """Return the hash of every window whose minimizer is a hot key."""
        pieces = _split_by_minimizer(shard.texts, self.length)
        _, window_keys = self._single_windows(
            shard, pieces, self.index.flags(hits, pieces.minimizers)
        )
        return window_keys, np.full(len(window_keys), INDEXED)

    def excerpts(self, shard: Shard, hits: pa.Table) -> pa.Table:
        """Return the pieces and individual windows that may contain a repeat."""
        pieces = _split_by_minimizer(shard.texts, self.length)
        flags = self.index.flags(
            hits.filter(pc.invert(hits["of_window"])), pieces.minimizers
        )
        is_regular_hit = flags == INDEXED | REPEATED
        hot_starts, window_keys = self._single_windows(shard, pieces, flags)
        is_window_hit = (
            self.index.flags(hits.filter(hits["of_window"]), window_keys) > 0
        )

        starts = np.append(pieces.starts[is_regular_hit], hot_starts[is_window_hit])
        stops = (
            np.append(pieces.stops[is_regular_hit] - 1, hot_starts[is_window_hit])
            + self.length
        )
        locations = {
            "route": np.append(
                pieces.minimizers[is_regular_hit], window_keys[is_window_hit]
            ).view(np.int64),
            "rank": shard.ranks()[
                np.searchsorted(shard.texts.offsets, starts, "right") - 1
            ],
            "shard": np.full(len(starts), shard.number),
            "start": starts,
            "stop": stops,
        }
        return self.search.cut(pa.table(locations), shard.texts.data, starts, stops)

    def _single_windows(
        self, shard: Shard, pieces: _Pieces, flags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_hot = flags & CROWDED > 0
        starts = concat_ranges(pieces.starts[is_hot], pieces.stops[is_hot])
        return starts, _hash_spans(shard.texts, starts, starts + self.length)


def _hash_spans(texts: Texts, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    slices = map(texts.data.tobytes().__getitem__, map(slice, starts, stops))
    return np.fromiter(map(xxh3_64_intdigest, slices), np.uint64, len(starts))


def _window_start_mask(texts: Texts, length: int) -> np.ndarray:
    """Return a mask of the positions with at least ``length`` bytes remaining in their text."""
    counts = np.maximum(texts.lengths - length + 1, 0)
    run_lengths = np.column_stack([counts, texts.lengths + 1 - counts]).ravel()
    return np.repeat(np.tile([True, False], len(counts)), run_lengths)


def _split_by_minimizer(texts: Texts, length: int) -> _Pieces:
    """Split all windows into runs that share a minimizer of about a third of the window length."""
    minimizer_length = max(1, length // 3 - 1)
    is_window_start = _window_start_mask(texts, length)
    padded = np.append(texts.data, np.zeros(length - 1, np.uint8))
    byte_hashes = mix64(np.arange(256))
    positions = np.arange(_SCAN_CHUNK_SIZE + length, dtype=np.uint64)
    position_mask = np.uint64((1 << len(positions).bit_length()) - 1)

    chunks = []
    for offset in range(0, len(is_window_start), _SCAN_CHUNK_SIZE):
        is_valid = is_window_start[offset : offset + _SCAN_CHUNK_SIZE]
        hashes = rolling_hash(
            byte_hashes[padded[offset : offset + _SCAN_CHUNK_SIZE + length - 1]],
            minimizer_length,
        )
        packed_hashes = hashes & ~position_mask | positions[: len(hashes)]
        min_hashes = rolling_min(packed_hashes, length - minimizer_length + 1)
        run_starts = np.flatnonzero(
            run_start_mask(min_hashes) | run_start_mask(is_valid)
        )
        minimizers = hashes[min_hashes[run_starts] & position_mask]
        is_new = (
            run_start_mask(minimizers)
            | run_start_mask(is_valid[run_starts])
            | run_start_mask(run_starts // _PIECE_GRID)
        )
        starts = run_starts[is_new]
        stops = np.append(starts[1:], len(is_valid))
        has_minimizer_twice = ~np.append(is_new[1:], True)[is_new]
        columns = (
            offset + starts,
            offset + stops,
            minimizers[is_new],
            has_minimizer_twice,
        )
        chunks.append([column[is_valid[starts]] for column in columns])
    return _Pieces(*map(np.concatenate, zip(*chunks, strict=True)))


def _find_repeats(length: int, pieces: pa.Table) -> pa.Table:
    """Build one BWT from the pieces and return the byte ranges of windows that also occur earlier."""
    texts = Texts(pieces["content"])
    symbols = texts.data + np.uint16(2)
    symbols[texts.offsets[1:] - 1] = 1
    symbols[-1] = 0
    is_repeat = mark_repeated_substrings(symbols, length) & _window_start_mask(
        texts, length
    )
    starts, stops = find_true_runs(is_repeat, texts.offsets)
    piece_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    shifts = pieces["start"].to_numpy()[piece_indices] - texts.offsets[piece_indices]
    shard_ids = pieces["shard"].to_numpy()[piece_indices]
    return build_repeats_table(shard_ids, starts + shifts, stops + length - 1 + shifts)


def _remove_repeats(shard: Shard, repeats: pa.Table) -> pa.Table:
    texts = shard.texts
    remove_mask = ranges_to_mask(
        len(texts.data), repeats["start"].to_numpy(), repeats["stop"].to_numpy()
    )
    keep_mask = ~remove_mask
    keep_mask[texts.offsets[1:] - 1] = False
    return pa.table(
        {
            "doc_id": shard.doc_ids,
            "n_bytes": texts.lengths,
            "removed": mask_to_spans(remove_mask, texts.offsets),
            "kept": binary_array(
                texts.data[keep_mask],
                lengths_to_offsets(segment_sums(keep_mask, texts.offsets)),
            ),
        }
    )
