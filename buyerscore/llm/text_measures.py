"""Per-document metrics for filtering out low-quality text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from buyerscore.llm.arrays import (
    ranges_to_mask,
    rolling_hash,
    mix64,
    offsets_to_parent_indices,
    segment_sums,
)
from buyerscore.llm.documents import SYMBOLS, sanitized_text
from buyerscore.llm.texts import Texts, Words, rebatch_by_bytes

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WINDOW_WORDS = 3


def text_measures() -> Column:
    """Return a struct of counts for the ``text`` column. All counts are 0 for null text.

    - ``n_words``: tokens separated by ASCII whitespace.
    - ``word_chars``: code points in words.
    - ``n_symbols``: markup symbols.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in any word trigram that occurs more than once in the text.
    """
    schema = ", ".join(f"{name} long" for name in MEASURES)
    return F.arrow_udf(_measure_texts, schema)(sanitized_text())


def fails_base_rules(
    measures: Column, min_words: int = 50, max_repeat_percent: int = 50
) -> Column:
    """Return whether a text is too short or too repetitive, based on its ``text_measures``."""
    num_words = measures["n_words"]
    num_repeat_words = measures["n_repeat_words"]
    return (num_words < min_words) | (
        100 * num_repeat_words > max_repeat_percent * num_words
    )


def _measure_texts(texts: pa.Array) -> pa.Array:
    batches = rebatch_by_bytes([pa.record_batch({"text": texts})])
    return pa.concat_arrays([_measure_batch(batch["text"]) for batch in batches])


def _measure_batch(column: pa.Array) -> pa.Array:
    texts = Texts(column)
    words = Words(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS.encode()))
    continuation_bytes = segment_sums(texts.data & 0xC0 == 0x80, texts.offsets)
    counts = [
        np.diff(words.offsets),
        segment_sums(words.stops - words.starts, words.offsets) - continuation_bytes,
        segment_sums(is_symbol[texts.data], texts.offsets),
        [_count_duplicate_lines(text) for text in column.cast(pa.binary()).to_pylist()],
        segment_sums(_mark_repeated_windows(words), words.offsets),
    ]
    return pa.StructArray.from_arrays(counts, MEASURES)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _mark_repeated_windows(words: Words) -> np.ndarray:
    text_indices = offsets_to_parent_indices(words.offsets)
    starts = np.flatnonzero(
        text_indices[: 1 - _WINDOW_WORDS] == text_indices[_WINDOW_WORDS - 1 :]
    )
    keys = rolling_hash(words.hashes(), _WINDOW_WORDS)[starts] + mix64(
        text_indices[starts]
    )
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeat_starts = starts[counts[inverse] > 1]
    return ranges_to_mask(len(words), repeat_starts, repeat_starts + _WINDOW_WORDS)
