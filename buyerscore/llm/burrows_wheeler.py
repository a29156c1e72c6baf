"""Suffix arrays, and longest common prefix (LCP) arrays from the Burrows-Wheeler transform (BWT).

See Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on
the Burrows-Wheeler transform" (Journal of Discrete Algorithms, 2013).

A string is an array of symbols below 512, terminated by a unique sentinel 0.
"""

from __future__ import annotations

import numpy as np

from buyerscore.llm.arrays import run_start_mask, concat_ranges

_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 63 // _SYMBOL_BITS


def build_suffix_array(string: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order.

    Each round re-sorts tied suffixes by the ranks of as many following blocks as fit in a sort key.
    """
    size = len(string)
    ranks_per_key = min(63 // size.bit_length(), 4)
    padded = np.append(string, np.zeros(_SYMBOLS_PER_KEY, np.int64))
    keys = np.zeros(size, np.int64)
    for step in range(_SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys |= padded[step : step + size]

    suffixes = np.arange(size)
    tied_rows = np.arange(size)
    ranks = np.empty(size, np.int64)
    prefix_length = _SYMBOLS_PER_KEY
    while len(tied_rows):
        # After two rounds the keys are nearly sorted, which favours the stable sort.
        order = np.argsort(
            keys, stable=prefix_length > ranks_per_key * _SYMBOLS_PER_KEY
        )
        suffixes[tied_rows] = tied_suffixes = suffixes[tied_rows][order]
        is_first = run_start_mask(keys[order])
        ranks[tied_suffixes] = np.maximum.accumulate(tied_rows * is_first)
        unresolved = np.flatnonzero(~(is_first & np.append(is_first[1:], True)))
        tied_rows = tied_rows[unresolved]
        tied_suffixes = tied_suffixes[unresolved]
        keys = ranks[tied_suffixes]
        for step in range(1, ranks_per_key):
            keys = keys * size + ranks.take(
                tied_suffixes + step * prefix_length, mode="clip"
            )
        prefix_length *= ranks_per_key
    return suffixes


def build_bounded_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    Suffixes that share their first ``length`` symbols form an interval of rows. Prepending each
    BWT symbol in that interval gives the intervals for ``length + 1``. If one of those ends at an
    unvisited boundary, the rows on either side share exactly ``length`` symbols, and only such
    intervals need to be extended again. The breadth-first traversal yields LCP values in increasing
    order, so boundaries still unvisited at ``max_lcp`` have an LCP of at least that length.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[symbol_order] = np.arange(size)
    is_first = run_start_mask(bwt[symbol_order])
    prev_occurrence = np.where(is_first, -1, np.roll(symbol_order, 1)).astype(np.int32)[
        lf_mapping
    ]
    is_last = np.roll(is_first, -1)
    next_occurrence = np.where(is_last, size, np.roll(symbol_order, -1)).astype(
        np.int32
    )[lf_mapping]

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    stops = np.array([size], np.int32)
    for length in range(max_lcp):
        if not len(starts):
            break
        rows = concat_ranges(starts, stops)
        widths = stops - starts
        first_rows = rows[prev_occurrence[rows] < np.repeat(starts, widths)]
        last_rows = rows[next_occurrence[rows] >= np.repeat(stops, widths)]
        # Intervals for the same prefix length are disjoint, so sorted starts and stops pair up.
        starts = np.sort(lf_mapping[first_rows])
        stops = np.sort(lf_mapping[last_rows]) + 1
        is_unvisited = lcp[stops] == max_lcp
        starts = starts[is_unvisited]
        stops = stops[is_unvisited]
        lcp[stops] = length
    return lcp[:size]


def mark_repeated_substrings(string: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of positions whose next ``length`` symbols also occur at an earlier offset."""
    suffixes = build_suffix_array(string)
    group_starts = np.flatnonzero(
        build_bounded_lcp_array(string[suffixes - 1], length) < length
    )
    is_repeated = np.ones(len(string), bool)
    is_repeated[np.minimum.reduceat(suffixes, group_starts)] = False
    return is_repeated
