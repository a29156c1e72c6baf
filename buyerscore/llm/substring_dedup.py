"""Removes passages that also occur in an earlier document, using fixed-block anchors.

Every document is split into non-overlapping *blocks* of half a window. A duplicate of a full window
therefore contains a block of its source, regardless of where it starts.

1. The blocks are indexed, and every block-length rolling window probes the index.
2. The occurrences of a matched block are grouped, along with their context, and extended word by
   word in both directions. The whole group is extended at once, so the cost grows with the number
   of occurrences rather than the number of pairs. Only one hit per window needs to be extended.
3. The extensions of neighbouring hits overlap, and their union gives the maximal repeats.

A block inside a common phrase is a hot key, with too many distinct contexts for one task. Windows
that have no other hit are routed individually by their own hash instead.

Hashes are only used for routing. Removal is based on comparing the actual words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from buyerscore.llm.arrays import (
    ranges_to_mask,
    rolling_hash,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
    rolling_min,
)
from buyerscore.llm.excerpts import (
    EXCERPTS_SCHEMA,
    ExcerptSearch,
    flag_hot_routes,
    build_repeats_table,
)
from buyerscore.llm.shards import (
    CROWDED,
    INDEXED,
    SHARD_BYTES,
    KeyIndex,
    Shard,
    ShardedCorpus,
    KeyOccurrences,
)
from buyerscore.llm.texts import SPANS_TYPE, Words, mask_to_spans

_BYTES_PER_WORD = 5

# Each window extends its hit with the smallest key. These sentinels sort after all regular keys.
_CROWDED_HIT = np.uint64(1 << 63)
_NO_HIT = np.uint64((1 << 64) - 1)


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, crowd: int = 8192, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input. Returns one row per input row: ``doc_id``, ``n_words``, the ``removed`` spans as
    word offsets, and the ``kept`` words, joined by single spaces.

    Null text is treated as empty, and other columns are ignored. Rows that share an id are not
    deduplicated against each other, so duplicate rows get the same result. Null ids sort last.

    ``crowd`` is the approximate number of distinct contexts at which a block is treated as a hot
    key and split up. Neither it nor ``shard_bytes`` affects the result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    corpus = ShardedCorpus(docs, shard_bytes)
    index = KeyIndex.sized_for(corpus, _BYTES_PER_WORD)
    matcher = _AnchorMatcher(window, crowd, index)

    hits = index.hits(corpus, matcher.probes)
    excerpts = corpus.meet(
        hits, matcher.excerpts, f"{EXCERPTS_SCHEMA}, lead long, starts array<long>"
    )
    repeats = matcher.search().repeats(excerpts)
    return corpus.meet(
        repeats,
        _remove_repeats,
        f"doc_id long, n_words long, removed {SPANS_TYPE}, kept string",
    )


class _Probes:
    """The block-length rolling windows of all texts that contain at least one full window.

    Each probe starts at word ``at``, and the windows containing it span ``starts`` to ``stops``.
    """

    def __init__(self, words: Words, window: int, block: int) -> None:
        has_window = np.diff(words.offsets) >= window
        text_starts = words.offsets[:-1][has_window]
        text_stops = words.offsets[1:][has_window]
        counts = text_stops - text_starts - block + 1
        self.at = concat_ranges(text_starts, text_starts + counts)
        text_starts = np.repeat(text_starts, counts)
        text_stops = np.repeat(text_stops, counts)
        self.word_hashes = words.hashes()
        self.keys = rolling_hash(self.word_hashes, block)[self.at]
        self.text_starts = text_starts
        self.starts = np.maximum(self.at + block - window, text_starts)
        self.stops = np.minimum(self.at + window, text_stops)


@dataclass(frozen=True)
class _AnchorMatcher:
    """Implements the passes that probe the block index and extend the hits."""

    window: int
    crowd: int
    index: KeyIndex

    @property
    def block(self) -> int:
        """The largest block length for which every window contains a full block."""
        return (self.window + 1) // 2

    def search(self) -> ExcerptSearch:
        """Build the excerpt search that extends the hits."""
        return ExcerptSearch(
            self.extend, within_documents=False, cover=_mark_whole_excerpts
        )

    def probes(self, shard: Shard) -> KeyOccurrences:
        """Return the probe keys, deduplicated per text, with block keys flagged ``INDEXED``."""
        probes = _Probes(Words(shard.texts), self.window, self.block)
        window_hashes = rolling_hash(probes.word_hashes, self.window)
        context_hashes = (
            window_hashes[probes.starts] + 2 * window_hashes[probes.stops - self.window]
        )
        is_block = (probes.at - probes.text_starts) % self.block == 0
        probe_flags = np.uint8(INDEXED) * is_block | flag_hot_routes(
            context_hashes, self.crowd
        )
        encoded = pa.array(probes.keys + mix64(probes.text_starts)).dictionary_encode()
        keys, flags = (
            np.zeros(len(encoded.dictionary), dtype) for dtype in (np.uint64, np.uint8)
        )
        keys[encoded.indices] = probes.keys
        np.bitwise_or.at(
            flags, encoded.indices.filter(probe_flags > 0), probe_flags[probe_flags > 0]
        )
        return keys, flags

    def excerpts(self, shard: Shard, hits: pa.Table) -> pa.Table:
        """Return the hits to extend, each with ``lead`` preceding words and its trailing context.

        An excerpt that repeats within a text is emitted once, with a list of all its ``starts``.
        """
        words = Words(shard.texts)
        probes = _Probes(words, self.window, self.block)
        is_anchor, hot_starts = self._choose(
            words, probes, self.index.flags(hits, probes.keys)
        )
        window_keys = rolling_hash(probes.word_hashes, self.window)[hot_starts]

        starts = np.append(probes.starts[is_anchor], hot_starts)
        stops = np.append(probes.stops[is_anchor], hot_starts + self.window)
        locations = {
            "route": np.append(probes.keys[is_anchor], window_keys).view(np.int64),
            "rank": shard.ranks()[np.searchsorted(words.offsets, starts, "right") - 1],
            "shard": np.full(len(starts), shard.number),
            "start": starts,
            "stop": stops,
            "lead": np.append(probes.at[is_anchor], hot_starts) - starts,
        }
        data, offsets = words.spaced()
        excerpts = self.search().cut(
            pa.table(locations), data, offsets[starts], offsets[stops] - 1
        )
        distinct = (
            excerpts.filter(pc.is_valid(excerpts["content"]))
            .group_by(["route", "rank", "shard", "lead", "content"], use_threads=False)
            .aggregate([("start", "min"), ("stop", "min"), ("start", "list")])
            .rename_columns(
                {"start_min": "start", "stop_min": "stop", "start_list": "starts"}
            )
        )
        duplicates = excerpts.filter(pc.is_null(excerpts["content"]))
        return pa.concat_tables(
            [distinct, duplicates], promote_options="default"
        ).combine_chunks()

    def _choose(
        self, words: Words, probes: _Probes, flags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the probes to extend and the starts of windows with only hot-key hits.

        Selection depends only on a window's words, so all its occurrences select the same anchor.
        """
        ranks = np.full(len(words) + self.window, _NO_HIT)
        is_hit = flags > 0
        is_hot = flags[is_hit] & CROWDED > 0
        ranks[probes.at[is_hit]] = np.where(
            is_hot, _CROWDED_HIT, probes.keys[is_hit] >> 1
        )
        max_context = self.window - self.block
        window_starts = probes.at[probes.stops - probes.at == self.window]
        min_ranks = rolling_min(ranks, max_context + 1)[window_starts]
        anchored_starts = window_starts[min_ranks < _CROWDED_HIT]
        anchor_ranks = min_ranks[min_ranks < _CROWDED_HIT]
        is_anchor = np.zeros(len(words), bool)
        for lead in range(max_context + 1):
            is_anchor[anchored_starts + lead] |= (
                ranks[anchored_starts + lead] == anchor_ranks
            )
        return is_anchor[probes.at], window_starts[min_ranks == _CROWDED_HIT]

    def extend(self, excerpts: pa.Table) -> pa.Table:
        """Extend each hit as far as it matches hits in earlier documents.

        Excerpts start in equivalence classes by anchor, and each added word refines the classes.
        """
        max_context = self.window - self.block
        columns = _align_words(excerpts, max_context, self.window + max_context)
        anchor_classes = reduce(_refine_classes, columns[max_context : self.window])
        left_classes = list(
            accumulate(
                columns[:max_context][::-1], _refine_classes, initial=anchor_classes
            )
        )
        right_classes = list(
            accumulate(columns[self.window :], _refine_classes, initial=anchor_classes)
        )

        ranks = excerpts["rank"].to_numpy()
        left_extent = np.full(len(ranks), -1)
        right_extent = np.full(len(ranks), -1)
        for num_before in range(max_context + 1):
            num_after = max_context - num_before
            classes = _refine_classes(
                left_classes[num_before], right_classes[num_after]
            )
            min_ranks = np.full(len(ranks), np.iinfo(np.int64).max)
            np.minimum.at(min_ranks, classes, ranks)
            is_full_window = (columns[num_after] > 0) & (
                columns[num_after + self.window - 1] > 0
            )
            is_repeat = is_full_window & (min_ranks[classes] < ranks)
            left_extent[is_repeat] = num_before
            right_extent[is_repeat] = np.maximum(right_extent[is_repeat], num_after)

        has_match = left_extent >= 0
        lead = excerpts["lead"].to_numpy()
        rel_starts = lead - left_extent
        rel_stops = lead + self.block + right_extent
        return _expand_to_occurrences(
            excerpts.filter(has_match), rel_starts[has_match], rel_stops[has_match]
        )


def _mark_whole_excerpts(excerpts: pa.Table) -> pa.Table:
    lengths = excerpts["stop"].to_numpy() - excerpts["start"].to_numpy()
    return _expand_to_occurrences(excerpts, np.zeros_like(lengths), lengths)


def _expand_to_occurrences(
    excerpts: pa.Table, rel_starts: np.ndarray, rel_stops: np.ndarray
) -> pa.Table:
    """Explode each excerpt's ``starts`` and shift its relative word range to each occurrence."""
    start_lists = excerpts["starts"].combine_chunks()
    row_indices = offsets_to_parent_indices(start_lists.offsets.to_numpy())
    starts = start_lists.flatten().to_numpy()
    shard_ids = excerpts["shard"].to_numpy()[row_indices]
    return build_repeats_table(
        shard_ids, starts + rel_starts[row_indices], starts + rel_stops[row_indices]
    )


def _align_words(excerpts: pa.Table, anchor_column: int, width: int) -> np.ndarray:
    """Encode the excerpts' words as 1-based ids in columns aligned on the anchor. 0 is padding."""
    word_lists = pc.split_pattern(excerpts["content"].combine_chunks(), " ")
    offsets = word_lists.offsets.to_numpy()
    start_cols = anchor_column - excerpts["lead"].to_numpy()
    columns = np.zeros((width, len(excerpts)), np.int32)
    word_ids = word_lists.flatten().dictionary_encode().indices.to_numpy() + 1
    columns[
        concat_ranges(start_cols, start_cols + np.diff(offsets)),
        offsets_to_parent_indices(offsets),
    ] = word_ids
    return columns


def _refine_classes(classes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Assign a 0-based id to each distinct (class, value) pair."""
    return (
        pa.array(classes.astype(np.int64) << 32 | values)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _remove_repeats(shard: Shard, repeats: pa.Table) -> pa.Table:
    words = Words(shard.texts)
    remove_mask = ranges_to_mask(
        len(words), repeats["start"].to_numpy(), repeats["stop"].to_numpy()
    )
    return pa.table(
        {
            "doc_id": shard.doc_ids,
            "n_words": np.diff(words.offsets),
            "removed": mask_to_spans(remove_mask, words.offsets),
            "kept": words.joined(~remove_mask),
        }
    )
