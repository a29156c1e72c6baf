"""Filter a large table by a set of keys at scan time, before any shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscore.distributed.skew import fits_broadcast, lookup_join

# Each key sets four bits of one 64-bit word. At two keys per word, the false positive rate is
# 1 in 2,000.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 2
# Caps the filter at 64 MiB. The false positive rate rises beyond 16 million keys.
_MAX_WORDS = 1 << 23


def bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match ``keys`` on all its columns, plus some false positives.

    ``keys`` is read twice, and its columns must have the same types in ``df``.
    """
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_index = F.expr(
        f"INT(shiftrightunsigned({key_hash}, {6 * _BITS_PER_KEY}) % {num_words}) AS word"
    )
    bit_exprs = (
        f"shiftleft(1L, INT(shiftright({key_hash}, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    mask = F.expr(" | ".join(bit_exprs))

    nonzero_words = keys.groupBy(word_index).agg(F.bit_or(mask).alias("bits")).toArrow()
    bitset = np.zeros(num_words, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    bitset_subquery = df.sparkSession.createDataFrame(
        pa.table({"words": [bitset]})
    ).scalar()
    return df.filter(F.get(bitset_subquery, word_index).bitwiseAND(mask) == mask)


def prefilter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys`` on all columns of ``keys``.

    If ``keys`` is too large to broadcast, a Bloom filter drops most non-matching rows before the
    shuffle.
    """
    candidates = df if fits_broadcast(keys) else bloom_filter(df, keys)
    return lookup_join(candidates, keys.distinct(), keys.columns, "left_semi").select(
        df.columns
    )
