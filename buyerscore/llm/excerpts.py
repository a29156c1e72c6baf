"""Partition and compare corpus excerpts to find repeated spans.

An excerpt is at least as long as the minimum repeat length. It has a ``route`` (the partition key
shared by all excerpts it must be compared with), its ``content``, the ``rank`` of its document, and
its ``start`` and ``stop`` offsets in its ``shard``. Only the first two occurrences of identical
content are compared. Later duplicates get the same result as the second and are split off both
before and after the shuffle, so millions of copies need no more task memory than two.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from buyerscore.llm.arrays import run_start_mask, mix64
from buyerscore.llm.shards import CROWDED

EXCERPTS_SCHEMA = (
    "route long, rank long, shard long, start long, stop long, content binary"
)
_REPEATS_SCHEMA = "shard long, start long, stop long"

_EXTRACT_BATCH_SIZE = 1 << 16
_COMPARE_BATCH_BYTES = 1 << 17


def flag_hot_routes(content_hashes: np.ndarray, hot_threshold: int) -> np.ndarray:
    """Flag a hash-based sample of one in ``hot_threshold`` distinct contents as ``CROWDED``.

    A route with far more distinct excerpts than that is almost certain to be flagged; duplicates
    do not raise the probability. The flag only affects excerpt extraction, never the result.
    """
    return (
        mix64(content_hashes) <= np.uint64((2**64 - 1) // hot_threshold)
    ) * np.uint8(CROWDED)


def build_repeats_table(
    shards: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Table:
    """Build a table of repeated spans, keyed by the shard that contains them."""
    return pa.table({"shard": shards, "start": starts, "stop": stops})


@dataclass(frozen=True)
class ExcerptSearch:
    """Finds repeated spans among excerpts.

    ``compare`` takes all excerpts of a batch of routes, earliest first, and returns their repeated
    spans. ``within_documents`` controls whether repeats within a document count. ``cover`` maps
    duplicate excerpts to their spans, for cases where one excerpt represents more than one span.
    """

    compare: Callable[[pa.Table], pa.Table]
    within_documents: bool
    cover: Callable[[pa.Table], pa.Table] = lambda duplicates: duplicates

    def cut(
        self,
        locations: pa.Table,
        data: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> pa.Table:
        """Build excerpts from ``locations``, with bytes ``starts`` to ``stops`` as their content.

        Duplicates after the second occurrence are shuffled with null content on separate routes.
        """
        source = data.tobytes()
        route_order = np.argsort(locations["route"].to_numpy())
        parts = []
        for rows in np.array_split(
            route_order, len(route_order) // _EXTRACT_BATCH_SIZE + 1
        ):
            bounds = zip(starts[rows].tolist(), stops[rows].tolist(), strict=True)
            contents = pa.array(
                [source[start:stop] for start, stop in bounds], pa.binary()
            )
            candidates, duplicates = self._fold(
                locations.take(rows).append_column("content", contents)
            )
            position_hashes = mix64(
                duplicates["shard"].to_numpy() << 32
                | duplicates["start"].to_numpy() >> 12
            )
            columns = dict(
                zip(duplicates.column_names, duplicates.columns, strict=True)
            )
            columns.update(
                route=position_hashes.view(np.int64),
                content=pa.nulls(len(duplicates), "binary"),
            )
            parts += [candidates, pa.table(columns)]
        return pa.concat_tables(parts).combine_chunks()

    def repeats(self, excerpts_df: DataFrame) -> DataFrame:
        """Return ``shard``, ``start`` and ``stop`` for every repeated span. Spans may overlap."""

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for spans in self._search(batches):
                yield from spans.select(["shard", "start", "stop"]).to_batches()

        sorted_df = excerpts_df.repartition("route").sortWithinPartitions("route")
        return sorted_df.mapInArrow(search_partition, _REPEATS_SCHEMA)

    def _search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        pending: list[pa.Table] = []
        for batch in batches:
            excerpts = pa.table(batch)
            yield excerpts.filter(pc.is_null(excerpts["content"]))
            with_content = excerpts.filter(pc.is_valid(excerpts["content"]))
            candidates, duplicates = self._fold(
                pa.concat_tables([*pending, with_content])
            )
            yield self.cover(duplicates)
            is_last_route = pc.equal(candidates["route"], excerpts["route"][-1])
            pending = [candidates.filter(is_last_route)]
            yield from self._compare_routes(candidates.filter(pc.invert(is_last_route)))
        for candidates in pending:
            yield from self._compare_routes(candidates)

    def _compare_routes(self, candidates: pa.Table) -> Iterator[pa.Table]:
        """Compare complete routes in batches sized to fit the CPU cache."""
        _, route_indices = np.unique(
            candidates["route"].to_numpy(), return_inverse=True
        )
        route_sizes = np.bincount(
            route_indices, pc.binary_length(candidates["content"]).to_numpy()
        )
        batch_ids = (np.cumsum(route_sizes) // _COMPARE_BATCH_BYTES)[route_indices]
        for batch_id in np.unique(batch_ids):
            yield self.compare(candidates.filter(batch_ids == batch_id))

    def _fold(self, excerpts: pa.Table) -> tuple[pa.Table, pa.Table]:
        """Return the first two occurrences of each content, earliest first, and later duplicates.

        Unless ``within_documents`` is set, all occurrences in one document count as one.
        """
        excerpts = excerpts.sort_by(
            [(name, "ascending") for name in ("rank", "shard", "start")]
        )
        content_ids = (
            excerpts["content"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        rows = np.argsort(content_ids, stable=True)
        is_first = run_start_mask(content_ids[rows])
        occurrence_keys = (
            rows if self.within_documents else excerpts["rank"].to_numpy()[rows]
        )
        dense_ranks = np.cumsum(is_first | run_start_mask(occurrence_keys))
        is_redundant = np.empty(len(rows), bool)
        is_redundant[rows] = (
            dense_ranks - np.maximum.accumulate(dense_ranks * is_first) >= 2
        )
        return excerpts.filter(~is_redundant), excerpts.filter(is_redundant)
