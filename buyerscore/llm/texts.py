"""Represents Arrow text columns as flat arrays of bytes and words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from buyerscore.llm.arrays import (
    run_start_mask,
    hash_slices,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_true_runs,
)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_SPACE = ord(" ")


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = 1 << 18
) -> Iterator[pa.RecordBatch]:
    """Yield the input rows in batches of about ``batch_bytes`` of ``text``, never splitting a row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + 64
        batch_starts = np.flatnonzero(
            run_start_mask(lengths_to_offsets(sizes)[:-1] // batch_bytes)
        )
        for start, stop in pairwise([*batch_starts, len(batch)]):
            yield batch.slice(start, stop - start)


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == _SPACE) | (data - np.uint8(9) <= 4)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose values are the bytes between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert the runs of True in a mask to per-text spans, as a ``SPANS_TYPE`` column."""
    starts, stops = find_true_runs(mask, offsets)
    list_offsets = np.searchsorted(starts, offsets)
    text_starts = offsets[offsets_to_parent_indices(list_offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, stops - text_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), spans)


class Texts:
    """Texts concatenated into one UTF-8 ``data`` array, with a newline appended to each.

    Text ``i`` and its newline span ``offsets[i]`` to ``offsets[i + 1]``.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray) -> None:
        encoded = column.cast(pa.large_binary()).to_pylist()
        self.data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
        self.lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.offsets = lengths_to_offsets(self.lengths + 1)


class Words:
    """Whitespace-delimited words, stored as ``starts`` and ``stops`` byte offsets into ``data``.

    Text ``i`` contains the words from ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    def __init__(self, texts: Texts) -> None:
        self.data = texts.data
        boundaries = np.flatnonzero(np.diff(is_white_space(texts.data), prepend=True))
        self.starts = boundaries[::2].copy()
        self.stops = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, texts.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_slices(self.data, self.starts, self.stops)

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, each followed by one space, and the word offsets."""
        whitespace_mask = is_white_space(self.data)
        keep_mask = ~whitespace_mask
        keep_mask[self.stops] = True
        data = np.where(whitespace_mask, np.uint8(_SPACE), self.data)[keep_mask]
        return data, lengths_to_offsets(self.stops - self.starts + 1)

    def joined(self, mask: np.ndarray) -> pa.Array:
        """For each text, join the words selected by ``mask`` with single spaces."""
        boundaries = np.append(
            np.column_stack([self.starts, self.stops]), len(self.data)
        )
        word_indices = np.flatnonzero(mask)
        words = binary_array(self.data, boundaries).take(2 * word_indices)
        list_offsets = np.searchsorted(word_indices, self.offsets).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(list_offsets, words), b" ").view(
            pa.string()
        )


class Characters:
    """Lowercased texts as one array of code points, with ``padding`` on both sides of each.

    Text ``i`` and its padding span ``offsets[i]`` to ``offsets[i + 1]``. Lowercasing preserves the
    number of code points, so positions are also valid for the original text.
    """

    def __init__(self, column: pa.Array, padding: str) -> None:
        padded = [
            f"{padding}{text}{padding}" for text in pc.utf8_lower(column).to_pylist()
        ]
        self.codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        self.offsets = lengths_to_offsets(
            np.fromiter(map(len, padded), np.int64, len(padded))
        )
        self.is_letter = np.strings.isalpha(self.codes.view("<U1"))
