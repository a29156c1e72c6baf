"""Partitions a corpus into small shards and finds the keys they have in common.

Finding duplicates takes several passes over each text, with messages exchanged between shards in
between. The texts are compressed and shuffled into shards once, and all passes of a query reuse
that shuffle. Messages are keyed by shard, so they carry neither document ids nor positions: a key
takes four bytes, and even the most frequent one is sent only once per shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from buyerscore.llm.arrays import run_start_mask, find_sorted, mix64
from buyerscore.llm.documents import select_id_and_text
from buyerscore.llm.texts import Texts, binary_array, rebatch_by_bytes

SHARD_BYTES = 4 << 20

# Per-key bit flags. A flag is set for a key if it is set on any of its occurrences.
INDEXED, REPEATED, CROWDED = 1, 2, 4
_FLAG_BITS = 3
_FLAG_MASK = (1 << _FLAG_BITS) - 1

# With 29 bits per key, one key in 500 collides within its bucket, regardless of corpus size.
_KEYS_PER_BUCKET = 1 << 20
_MESSAGE_SCHEMA = "shard long, bucket long, codes binary"


class Shard:
    """The documents of one shard, sorted so that every pass sees the same order."""

    def __init__(self, table: pa.Table) -> None:
        texts = map(ZstdDecompressor().decompress, table["compressed"].to_pylist())
        table = table.select(["shard", "doc_id"]).append_column(
            "text", pa.array(texts, pa.binary())
        )
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = table["shard"][0].as_py()
        self.doc_ids = table["doc_id"]
        self.texts = Texts(table["text"])

    def ranks(self) -> np.ndarray:
        """Return the document ids, with nulls replaced by the maximum int64 so they sort last."""
        return self.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()


class ShardedCorpus:
    """Documents hash-partitioned by id into shards of about ``shard_bytes`` of text."""

    def __init__(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> None:
        text_df = select_id_and_text(docs)
        self.partitions = int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self.text_bytes = (
            text_df.agg(F.sum(F.octet_length("text") + F.lit(16))).first()[0] or 0
        )
        num_shards = max(self.partitions, self.text_bytes // shard_bytes + 1)
        shard_hash = F.xxhash64("doc_id", F.when(F.isnull("doc_id"), F.col("text")))
        sharded_df = text_df.withColumn("shard", F.pmod(shard_hash, F.lit(num_shards)))
        self._rows = sharded_df.mapInArrow(
            _compress, "doc_id long, shard long, compressed binary"
        )

    def map(self, func: Callable[[Shard], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each shard and return the resulting rows."""
        return self._rows.groupBy("shard").applyInArrow(
            lambda table: func(Shard(table)), schema
        )

    def meet(
        self,
        messages: DataFrame,
        func: Callable[[Shard, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with ``messages`` by shard and apply ``func`` to each group."""
        docs, messages = (
            df.toDF(*df.columns).groupBy("shard") for df in (self._rows, messages)
        )
        return docs.cogroup(messages).applyInArrow(
            lambda left, right: func(Shard(left), right), schema
        )


def _compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = ZstdCompressor(level=1)
    for batch in rebatch_by_bytes(batches, SHARD_BYTES):
        compressed = [compressor.compress(text.as_buffer()) for text in batch["text"]]
        yield batch.drop_columns("text").append_column(
            "compressed", pa.array(compressed)
        )


KeyOccurrences = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class KeyIndex:
    """Finds each shard's hits: keys that are ``INDEXED`` in any shard and occur more than once.

    Keys are truncated before the shuffle, so there are a few false positives but no false negatives.
    """

    buckets: int

    @classmethod
    def sized_for(cls, corpus: ShardedCorpus, bytes_per_key: int) -> KeyIndex:
        """Create an index whose buckets stay small, assuming one key per ``bytes_per_key`` of text."""
        return cls(
            max(
                corpus.partitions,
                corpus.text_bytes // bytes_per_key // _KEYS_PER_BUCKET,
            )
        )

    def hits(
        self, corpus: ShardedCorpus, get_keys: Callable[[Shard], KeyOccurrences]
    ) -> DataFrame:
        """Return per-shard hit messages for the 64-bit keys and flags produced by ``get_keys``."""
        return _find_hits(
            corpus.map(
                lambda shard: self._parcels(shard, *get_keys(shard)), _MESSAGE_SCHEMA
            )
        )

    def hits_after(
        self,
        corpus: ShardedCorpus,
        messages: DataFrame,
        get_keys: Callable[[Shard, pa.Table], KeyOccurrences],
    ) -> DataFrame:
        """Like ``hits``, but for keys that depend on ``messages`` from an earlier pass."""

        def build_messages(shard: Shard, shard_messages: pa.Table) -> pa.Table:
            return self._parcels(shard, *get_keys(shard, shard_messages))

        return _find_hits(corpus.meet(messages, build_messages, _MESSAGE_SCHEMA))

    def flags(self, hits: pa.Table, keys: np.ndarray) -> np.ndarray:
        """Look up each key's corpus-wide flags in a shard's hits, returning 0 for missing keys."""
        hit_codes = np.sort(_unpack(hits, "bucket"))
        positions = find_sorted(
            hit_codes >> _FLAG_BITS, self._codes(keys) >> _FLAG_BITS
        )
        return np.append((hit_codes & _FLAG_MASK).astype(np.uint8), np.uint8(0))[
            positions
        ]

    def _codes(self, keys: np.ndarray) -> np.ndarray:
        """Encode keys: bucket in the high 32 bits, truncated key and zeroed flags in the low 32."""
        hashes = mix64(keys)
        return (hashes >> 32) * np.uint64(self.buckets) >> 32 << 32 | hashes & (
            0xFFFFFFFF - _FLAG_MASK
        )

    def _parcels(self, shard: Shard, keys: np.ndarray, flags: np.ndarray) -> pa.Table:
        merged, _ = _merge_codes(np.sort(self._codes(keys) | flags.astype(np.uint64)))
        bucket_ids, codes = _pack(merged)
        shard_ids = np.full(len(bucket_ids), shard.number)
        return pa.table({"shard": shard_ids, "bucket": bucket_ids, "codes": codes})


def _find_hits(messages: DataFrame) -> DataFrame:
    return messages.groupBy("bucket").applyInArrow(
        lambda bucket: _resolve_bucket_hits(bucket), _MESSAGE_SCHEMA
    )


def _resolve_bucket_hits(messages: pa.Table) -> pa.Table:
    """Merge one bucket's messages and return each hit to every shard that sent its key."""
    shard_codes = _unpack(messages, "shard")
    by_code = np.sort(shard_codes << 32 | shard_codes >> 32)
    merged, counts = _merge_codes(by_code >> 32)
    is_hit = merged & (INDEXED | REPEATED) == INDEXED | REPEATED
    source_shards = by_code[np.repeat(is_hit, counts)] << 32
    shard_ids, codes = _pack(
        np.sort(source_shards | np.repeat(merged[is_hit], counts[is_hit]))
    )
    bucket_ids = np.full(len(shard_ids), messages["bucket"][0].as_py())
    return pa.table({"shard": shard_ids, "bucket": bucket_ids, "codes": codes})


def _merge_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate sorted codes by key, combining their flags. Return the codes and their counts."""
    run_starts = np.flatnonzero(run_start_mask(codes >> _FLAG_BITS))
    counts = np.diff(run_starts, append=len(codes))
    return (
        np.bitwise_or.reduceat(codes, run_starts) | (counts > 1) * np.uint64(REPEATED),
        counts,
    )


def _pack(values: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Group sorted values by their high 32 bits and pack each group's low 32 bits as binary."""
    run_starts = np.flatnonzero(run_start_mask(values >> 32))
    low_bits = binary_array(
        values.astype("<u4").view(np.uint8), 4 * np.append(run_starts, len(values))
    )
    return (values[run_starts] >> 32).astype(np.int64), low_bits


def _unpack(messages: pa.Table, high_bits_col: str) -> np.ndarray:
    packed = messages["codes"].to_pylist()
    counts = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
    high_bits = np.repeat(messages[high_bits_col].to_numpy().astype(np.uint64), counts)
    return high_bits << 32 | np.frombuffer(b"".join(packed), "<u4")
