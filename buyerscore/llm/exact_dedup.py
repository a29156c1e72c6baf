"""Exact document deduplication using an extendible hash index on shared storage.

The leading bits of a text's hash, its *key*, select a directory slot, which points to a bucket. An
overflowing bucket is split on one more bit, and the directory doubles if that exceeds its global
depth. Each bucket is a Parquet folder written by a single task. Inserts are copy-on-write: they
rewrite the affected buckets, then publish a new directory, so an interrupted insert has no effect.

The documents are read twice. Bucket splits are planned from the digests alone. The texts are then
combined map-side with duplicates in the same batch and shuffled once, to their bucket's partition.

See Fagin, Nievergelt, Pippenger and Strong, "Extendible Hashing" (ACM TODS, 1979).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from buyerscore.distributed.scratch import (
    materialize,
    materialize_and_observe,
    temporary_folder,
)
from buyerscore.distributed.skew import lookup_join
from buyerscore.llm.documents import select_id_and_text
from buyerscore.llm.texts import rebatch_by_bytes
from buyerscore.sources.files import Folder

BUCKET_BYTES = 8 << 20
KEY_BITS = 63

# The directory has at most 2 ** MAX_DEPTH slots. Beyond that, buckets exceed their capacity.
MAX_DEPTH = 20

_DEDUP_BATCH_BYTES = 16 << 20
_WRITE_BATCH_BYTES = 1 << 20

# The index stores one entry per distinct text.
_ENTRY_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "text": pa.string(),
        "size": pa.int32(),
        "text_sha256": pa.string(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
    }
)
_BUCKETED_ENTRY_SCHEMA = _ENTRY_SCHEMA.append(pa.field("bucket", pa.int64()))
_DIGEST_COLUMNS = ["key", "size", "text_sha256"]


def find_exact_duplicates(docs: DataFrame, index_path: str | None = None) -> DataFrame:
    """Group texts that are identical after ASCII lower-casing, marking each group's max id as kept.

    Returns one row per input row: ``doc_id``, the ``keep_id`` of its group, ``group_size``, a
    ``kept`` flag, and ``text_sha256`` of the lower-cased text. The index is stored in a temporary
    shared folder, unless ``index_path`` specifies a persistent index to create or update.

    Null text is treated as empty, and other columns are ignored. Duplicate rows each count towards
    their group and get the same result. Rows with a null id also count, but are never kept.
    ``docs`` must be deterministic, as it is read more than once.
    """
    spark = docs.sparkSession
    with temporary_folder(spark) as folder:
        return HashIndex(spark, index_path or folder).insert(docs)


@dataclass(frozen=True)
class BucketDirectory:
    """Stores each slot's local depth: the number of leading key bits shared within its bucket.

    A bucket id is a binary 1 followed by those bits, so it is stable when the directory doubles.
    """

    local_depths: np.ndarray

    @property
    def depth(self) -> int:
        """The global depth: the number of key bits used to select a slot."""
        return len(self.local_depths).bit_length() - 1

    def buckets(self, slots: np.ndarray) -> np.ndarray:
        """Return the bucket id of each slot."""
        return (slots | 1 << self.depth) >> (self.depth - self.local_depths[slots])

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the directory slot of each key."""
        return keys >> (KEY_BITS - self.depth)

    def split(self, buckets: np.ndarray) -> BucketDirectory:
        """Increment the buckets' local depths, doubling the directory if any has a single slot."""
        should_split = np.isin(self.buckets(np.arange(len(self.local_depths))), buckets)
        new_depths = self.local_depths + should_split
        return BucketDirectory(
            np.repeat(new_depths, 2) if new_depths.max() > self.depth else new_depths
        )

    def fitted(
        self, prefix_sizes: pa.Table, capacity: int, max_depth: int
    ) -> BucketDirectory:
        """Split until each bucket is within ``capacity``, has one key or reaches ``max_depth``."""
        keys, sizes, has_more_keys = (
            prefix_sizes[name].to_numpy() for name in ("key", "size", "more")
        )
        buckets, bucket_indices = np.unique(
            self.buckets(self.slots(keys)), return_inverse=True
        )
        is_overfull = (np.bincount(bucket_indices, sizes) > capacity) & (
            np.bincount(bucket_indices, 1 + has_more_keys) > 1
        )
        to_split = buckets[is_overfull & (buckets < 1 << max_depth)]
        return (
            self.split(to_split).fitted(prefix_sizes, capacity, max_depth)
            if len(to_split)
            else self
        )


class HashIndex:
    """Index of the distinct texts of all inserted documents. Supports one writer at a time.

    Buckets split when they exceed ``bucket_bytes`` of text. Hash collisions are resolved by
    chaining and comparing the texts, so a small ``hash_bits`` is slower but never changes results.
    ``hash_bits`` must stay the same for the lifetime of an index.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_bytes: int = BUCKET_BYTES,
        hash_bits: int = KEY_BITS,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._bucket_bytes = bucket_bytes
        self._hash_bits = hash_bits
        versions = self._folder.names("directory/*.json")
        self._version = len(versions)
        state = {"local_depths": [0], "pages": {}}
        if versions:
            state = json.loads(
                self._folder.read_text(f"directory/{versions[self._version - 1]}")
            )
        self.directory = BucketDirectory(np.array(state["local_depths"], np.int8))
        self.pages = {int(bucket): page for bucket, page in state["pages"].items()}

    def entries(self) -> DataFrame:
        """Return each distinct lower-cased ``text``, its digest, ``keep_id`` and ``group_size``."""
        return self._read(self.pages).select(
            "text", "text_sha256", "keep_id", "group_size"
        )

    def insert(self, docs: DataFrame) -> DataFrame:
        """Insert documents and return their index-wide groups, as in ``find_exact_duplicates``."""
        groups_df = self._copy_groups(docs)
        with temporary_folder(self._spark) as folder:
            digests_df, new_bytes = materialize_and_observe(
                groups_df.select(*_DIGEST_COLUMNS, "doc_ids"),
                F.expr("coalesce(sum(size), 0)"),
                folder,
            )
            entries_df = self._insert_groups(groups_df, digests_df, new_bytes)
            joined_df = lookup_join(
                digests_df.select(F.explode("doc_ids").alias("doc_id"), "text_sha256"),
                entries_df.select("text_sha256", "keep_id", "group_size"),
                "text_sha256",
            )
            is_kept = F.expr("coalesce(doc_id = keep_id, false) AS kept")
            return materialize(
                joined_df.select(
                    "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
                )
            )

    def _insert_groups(
        self, groups_df: DataFrame, digests_df: DataFrame, new_bytes: int
    ) -> DataFrame:
        """Upsert duplicate groups into their buckets and return all entries of those buckets."""
        affected_buckets = self._stored_buckets_of(digests_df)
        existing_df = self._read(affected_buckets)
        entries_df = groups_df.select(_ENTRY_SCHEMA.names).union(
            existing_df.select(_ENTRY_SCHEMA.names)
        )

        # Aggregate sizes over prefixes a few bits longer than uniformly distributed keys need.
        estimated_depth = (
            self.directory.depth + (new_bytes // self._bucket_bytes).bit_length()
        )
        prefix_bits = min(estimated_depth + 3, MAX_DEPTH)
        prefix_sizes = _compute_prefix_sizes(
            digests_df.select(_DIGEST_COLUMNS).union(
                existing_df.select(_DIGEST_COLUMNS)
            ),
            prefix_bits,
        )
        directory = self.directory.fitted(prefix_sizes, self._bucket_bytes, prefix_bits)
        output_buckets = np.unique(
            directory.buckets(directory.slots(prefix_sizes["key"].to_numpy()))
        ).tolist()
        output_dir = f"pages/{uuid.uuid4().hex}"
        self._write_buckets(entries_df, directory, output_dir)

        pages = {
            bucket: page
            for bucket, page in self.pages.items()
            if bucket not in affected_buckets
        }
        self._publish(
            directory, pages | {n: f"{output_dir}/bucket={n}" for n in output_buckets}
        )
        return self._read(output_buckets)

    def _copy_groups(self, docs: DataFrame) -> DataFrame:
        """Combine duplicates within each batch into one entry with their ``doc_ids``."""
        return (
            select_id_and_text(docs)
            .mapInArrow(
                partial(_combine_duplicates, self._hash_bits),
                "key long, text string, doc_ids array<long>",
            )
            .selectExpr(
                "*",
                "octet_length(text) AS size",
                "sha2(text, 256) AS text_sha256",
                "array_max(doc_ids) AS keep_id",
                "bigint(size(doc_ids)) AS group_size",
            )
        )

    def _stored_buckets_of(self, digests_df: DataFrame) -> set[int]:
        if not self.pages:
            return set()
        slots_df = digests_df.select(
            F.shiftright("key", KEY_BITS - self.directory.depth)
        ).distinct()
        return (
            self.pages.keys()
            & self.directory.buckets(slots_df.toArrow()[0].to_numpy()).tolist()
        )

    def _read(self, buckets: Iterable[int]) -> DataFrame:
        paths = [self._folder / self.pages[bucket] for bucket in buckets]
        return self._spark.read.schema(from_arrow_schema(_ENTRY_SCHEMA)).parquet(*paths)

    def _write_buckets(
        self, entries_df: DataFrame, directory: BucketDirectory, output_dir: str
    ) -> None:
        """Range-partition entries on bucket boundaries, merge duplicates and write the buckets."""
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))

        def assign_partitions(keys: pa.Array) -> pa.Array:
            slots = directory.slots(keys.to_numpy())
            unused_bits = directory.depth - directory.local_depths[slots]
            partition_ids = (
                slots >> unused_bits << unused_bits
            ) * num_partitions >> directory.depth
            buckets = directory.buckets(slots)
            return pa.StructArray.from_arrays(
                [buckets, partition_ids], ["bucket", "owner"]
            )

        assignment = F.arrow_udf(assign_partitions, "bucket long, owner long")(
            "key"
        ).alias("place")
        (
            entries_df.select(*_ENTRY_SCHEMA.names, assignment)
            .repartitionById(num_partitions, F.col("place.owner").cast("int"))
            .select(*_ENTRY_SCHEMA.names, "place.bucket")
            .sortWithinPartitions("key")
            .mapInArrow(_merge_chains, from_arrow_schema(_BUCKETED_ENTRY_SCHEMA))
            .write.parquet(
                self._folder / output_dir, partitionBy="bucket", compression="zstd"
            )
        )

    def _publish(self, directory: BucketDirectory, pages: dict[int, str]) -> None:
        state = {"local_depths": directory.local_depths.tolist(), "pages": pages}
        self._folder.publish_text(
            f"directory/{self._version:010}.json", json.dumps(state)
        )
        self.directory, self.pages, self._version = directory, pages, self._version + 1


def _compute_prefix_sizes(digests_df: DataFrame, prefix_bits: int) -> pa.Table:
    """Return each key prefix's min key, a multiple-keys flag and total bytes of distinct text."""
    return (
        digests_df.distinct()
        .groupBy(F.shiftright("key", KEY_BITS - prefix_bits))
        .agg(
            *map(
                F.expr,
                ["min(key) AS key", "max(key) > min(key) AS more", "sum(size) AS size"],
            )
        )
        .toArrow()
    )


def _combine_duplicates(
    hash_bits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _DEDUP_BATCH_BYTES):
        rows = pa.table(
            {"text": pc.ascii_lower(batch["text"]), "doc_id": batch["doc_id"]}
        )
        groups = rows.group_by("text", use_threads=False).aggregate(
            [("doc_id", "list")]
        )
        hashes = (xxh3_64_intdigest(text.as_buffer()) for text in groups["text"])
        keys = [value >> (64 - hash_bits) << (KEY_BITS - hash_bits) for value in hashes]
        columns = {
            "key": keys,
            "text": groups["text"],
            "doc_ids": groups["doc_id_list"],
        }
        yield from pa.table(columns).to_batches()


def _merge_chains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge duplicate entries in a partition sorted by key, one collision chain at a time."""
    entries = (
        entry for batch in rebatch_by_bytes(batches) for entry in batch.to_pylist()
    )
    merged, merged_bytes = [], 0
    for _, same_key_entries in groupby(entries, itemgetter("key")):
        chain = _build_collision_chain(same_key_entries)
        merged += chain
        merged_bytes += sum(len(entry["text"]) + 64 for entry in chain)
        if merged_bytes >= _WRITE_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(merged, _BUCKETED_ENTRY_SCHEMA)
            merged, merged_bytes = [], 0
    yield pa.RecordBatch.from_pylist(merged, _BUCKETED_ENTRY_SCHEMA)


def _build_collision_chain(same_key_entries: Iterable[dict]) -> list[dict]:
    """Merge entries that share a key into one entry per distinct text."""
    chain: list[dict] = []
    for incoming in same_key_entries:
        entry = next(
            (entry for entry in chain if entry["text"] == incoming["text"]), None
        )
        if entry is None:
            chain.append(incoming)
        else:
            entry["keep_id"] = max(
                {entry["keep_id"], incoming["keep_id"]} - {None}, default=None
            )
            entry["group_size"] += incoming["group_size"]
    return chain
