"""Jaccard similarity self-join on word shingles, with clustering of the near-duplicates.

1. Documents with identical shingle sets are deduplicated to one representative.
2. The tries of an LSH forest are truncated at the shortest prefix a search may use, and Spark
   buckets the representatives by these nodes. Those that share no bucket have no links.
3. The rest take the minimum member of their buckets, in a pseudo-random order, as their *home*
   partition, and also probe the lower homes of the documents they share a bucket with. Each
   candidate pair thus falls in exactly one partition, however many trees produce it, and pairs
   are never materialized as rows.
4. In a large partition, the documents very close to its consensus shingle set form its *core*. Any
   two are provably linked, so their links are counted in linear time without pairwise comparison.
5. A partition is split into *tiles* with a bounded number of indexed and probe documents. In a
   tile, each probe searches the tries, and its candidates are verified on the full shingle sets.
6. Cores and tiles return link counts and spanning stars, whose connected components are the
   clusters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from buyerscore.distributed.components import connected_components
from buyerscore.distributed.prefilter import bloom_filter
from buyerscore.distributed.scratch import materialize
from buyerscore.distributed.skew import lookup_join
from buyerscore.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from buyerscore.llm.documents import select_id_and_text, deduplicate_by_id, text_hash
from buyerscore.llm.lsh_forest import LshForest, Tries, compute_shingle_sets
from buyerscore.llm.texts import Texts, Words, rebatch_by_bytes

# A document takes one tile slot, plus one more for each multiple of this many bytes.
_BYTES_PER_SLOT = 32 << 10
# Number of documents sampled per partition to pick its consensus shingles by majority vote.
_VOTERS = 9

_PROBE_KEY = ["doc_id", "host"]


def jaccard_join(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    shingle_words: int = 5,
    tile_size: int = 256,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``forest.threshold``.

    Returns one row per ``doc_id`` with ``n_links``, the number of other documents that meet the
    threshold, including exact duplicates, and ``class_id``, the minimum id in its connected
    component. There are no false positives, and each link is found with probability at least
    ``forest.recall``.

    Words are split on ASCII whitespace and are not normalized. A text with fewer than
    ``shingle_words`` words links only to texts with the same words, so null and empty texts form
    one cluster. Rows are deduplicated by id, rows with a null id are dropped, and other columns are
    ignored. ``tile_size`` is the approximate number of documents a task indexes at once.
    """
    sketches = materialize(_compute_sketches(docs, forest, shingle_words))
    representatives = materialize(
        sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.max("bytes").alias("bytes"),
            F.first("nodes").alias("nodes"),
        )
    )
    probes = _route_probes(representatives)
    indexed_docs = materialize(
        _join_texts(materialize(_assign_tile_rows(probes, tile_size)), docs)
    )
    cores = materialize(_find_cores(indexed_docs, forest, shingle_words))
    tiles = _assign_to_tiles(probes, indexed_docs, cores, tile_size).groupBy(
        "host", "tile"
    )
    tile_links = tiles.applyInArrow(
        lambda tile: _search_tile(tile, forest, shingle_words),
        "doc_id long, links long, centre long",
    )
    links = materialize(tile_links.unionByName(_count_core_links(cores)))

    link_counts = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    components = connected_components(links.selectExpr("doc_id AS a", "centre AS b"))
    clusters = (
        representatives.join(link_counts, "doc_id", "left")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .selectExpr(
            "digest",
            "coalesce(component, doc_id) AS class_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    return lookup_join(sketches.select("doc_id", "digest"), clusters, "digest").drop(
        "digest"
    )


def _compute_sketches(
    docs: DataFrame, forest: LshForest, shingle_words: int
) -> DataFrame:
    """Return the text size, shingle set digest and top LSH nodes for each document id."""
    hashed_docs = select_id_and_text(docs, text_hash().alias("text_hash")).filter(
        "doc_id IS NOT NULL"
    )
    schema = "doc_id long, text_hash long, digest string, bytes int, nodes array<long>"
    return (
        hashed_docs.mapInArrow(partial(_sketch_batches, forest, shingle_words), schema)
        .groupBy("doc_id")
        .agg(F.expr("min_by(struct(digest, bytes, nodes), text_hash) AS sketch"))
        .select("doc_id", "sketch.*")
    )


def _sketch_batches(
    forest: LshForest, shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        shingle_sets = compute_shingle_sets(Words(Texts(batch["text"])), shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "digest": [xxh3_128_hexdigest(shingles) for shingles in shingle_sets],
                "bytes": pc.binary_length(batch["text"]),
                "nodes": list(forest.top_nodes(shingle_sets).view(np.int64)),
            }
        )


def _route_probes(representatives: DataFrame) -> DataFrame:
    """Return one row per ``host`` partition to probe, for each representative sharing a node."""
    members = representatives.select("doc_id", F.explode("nodes").alias("node"))
    shared_nodes = materialize(
        members.groupBy("node")
        .agg(F.min(F.xxhash64("doc_id")).alias("least"), F.count("*").alias("members"))
        .filter("members > 1")
        .drop("members")
    )
    assignments = materialize(
        lookup_join(members, shared_nodes, "node", "inner").select(
            "doc_id",
            "node",
            F.min("least").over(Window.partitionBy("doc_id")).alias("home"),
        )
    )
    node_partitions = assignments.selectExpr("node", "home AS host").distinct()
    probes = (
        lookup_join(assignments, node_partitions, "node", "inner")
        .filter("host <= home")
        .drop("node")
    )
    doc_sizes = representatives.selectExpr(
        "doc_id", "copies", f"1 + bytes DIV {_BYTES_PER_SLOT} AS places"
    )
    return materialize(probes.distinct().join(doc_sizes, "doc_id"))


def _assign_tile_rows(probes: DataFrame, tile_size: int) -> DataFrame:
    """Hash each document to a row ``y`` of the ``height`` tile rows in its home partition."""
    home_docs = probes.filter("home = host").drop("host")
    heights = home_docs.groupBy("home").agg(
        F.expr(f"ceil(sum(places) / {tile_size}) AS height")
    )
    return lookup_join(home_docs, heights, "home", "inner").selectExpr(
        "doc_id", "home", "copies", "height", "pmod(xxhash64(doc_id, 'y'), height) AS y"
    )


def _join_texts(indexed_docs: DataFrame, docs: DataFrame) -> DataFrame:
    """Join texts to the indexed documents, using a Bloom filter to avoid shuffling the rest."""
    prefiltered = bloom_filter(select_id_and_text(docs), indexed_docs.select("doc_id"))
    return deduplicate_by_id(prefiltered).join(indexed_docs, "doc_id")


def _find_cores(
    indexed_docs: DataFrame, forest: LshForest, shingle_words: int
) -> DataFrame:
    """Return the core members of each partition that needs more than one row of tiles."""
    large_partitions = indexed_docs.filter("height > 1")
    sample_rank = F.row_number().over(
        Window.partitionBy("home").orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    samples = (
        large_partitions.withColumn("turn", sample_rank)
        .filter(F.col("turn") <= _VOTERS)
        .selectExpr("home", "text", "explode(sequence(0, height - 1)) AS y")
    )
    tile_rows = large_partitions.unionByName(samples, allowMissingColumns=True).groupBy(
        "home", "y"
    )
    return tile_rows.applyInArrow(
        lambda group: _filter_core_members(group, forest, shingle_words),
        "doc_id long, home long, copies long",
    )


def _filter_core_members(
    group: pa.Table, forest: LshForest, shingle_words: int
) -> pa.Table:
    """Keep the documents within half the allowed distance of the consensus shingle set.

    If two sets are missing a total of ``m`` shingles from a set ``C`` and have ``e`` extra ones,
    their intersection is at least ``|C| - m`` and their union at most ``|C| + e``. Rows with a null
    id are the samples that determine the consensus.
    """
    shingle_sets = compute_shingle_sets(Words(Texts(group["text"])), shingle_words)
    is_sample = group["doc_id"].is_null().to_numpy()
    shingles, votes = np.unique(
        np.concatenate([*compress(shingle_sets, is_sample)]), return_counts=True
    )
    consensus = shingles[2 * votes > is_sample.sum()]
    index = _CandidateIndex(shingle_sets)
    overlaps = index.overlaps(consensus, np.arange(len(shingle_sets)))
    numerator, denominator = forest.threshold_ratio()
    distances = (len(consensus) - overlaps) * denominator + (
        index.sizes - overlaps
    ) * numerator
    is_close = 2 * distances <= len(consensus) * (denominator - numerator)
    return group.select(["doc_id", "home", "copies"]).filter(is_close & ~is_sample)


def _count_core_links(cores: DataFrame) -> DataFrame:
    totals = cores.groupBy("home").agg(
        F.sum("copies").alias("all"), F.min("doc_id").alias("centre")
    )
    members = lookup_join(cores, totals, "home", "inner")
    return members.select(
        "doc_id", (F.col("all") - F.col("copies")).alias("links"), "centre"
    )


def _assign_to_tiles(
    probes: DataFrame, indexed_docs: DataFrame, cores: DataFrame, tile_size: int
) -> DataFrame:
    """Replicate each indexed document across one tile row, and each probe across one column.

    Core members do not probe their own home partition.
    """
    flagged = materialize(
        probes.join(
            cores.selectExpr("doc_id", "home AS host", "true AS in_core"),
            _PROBE_KEY,
            "left",
        )
        .fillna(False, "in_core")
        .selectExpr(*_PROBE_KEY, "places", "in_core", "home = host AS at_home")
    )
    grids = flagged.groupBy("host").agg(
        F.expr(f"ceil(sum(IF(at_home, places, 0)) / {tile_size}) AS height"),
        F.expr(f"ceil(sum(IF(in_core, 0, places)) / {tile_size}) AS width"),
    )
    with_grid = lookup_join(flagged, grids.filter("width > 0"), "host", "inner")
    tile_ids_sql = """array_union(
        IF(in_core, array(), sequence(x, height * width - 1, width)),
        IF(at_home, sequence(y * width, y * width + width - 1), array()))"""
    return (
        with_grid.join(indexed_docs.select("doc_id", "copies", "y", "text"), "doc_id")
        .withColumn("x", F.expr("pmod(xxhash64(doc_id, 'x'), width)"))
        .withColumn("tile", F.explode(F.expr(tile_ids_sql)))
        .selectExpr(
            "* EXCEPT (places, height, width, x, y)",
            "at_home AND tile DIV width = y AS resides",
            "NOT in_core AND tile % width = x AS visits",
        )
    )


class _CandidateIndex:
    """Index of shingle sets for exact verification of a probe's candidates."""

    def __init__(self, shingle_sets: Sequence[np.ndarray]) -> None:
        self.sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        self._offsets = lengths_to_offsets(self.sizes)
        all_shingles = np.concatenate([np.empty(0, np.uint64), *shingle_sets])
        self._vocabulary, self._numbers = np.unique(all_shingles, return_inverse=True)

    def overlaps(self, shingles: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Return the intersection size of ``shingles`` with each given member's set."""
        is_shared = np.zeros(len(self._vocabulary) + 1, bool)
        is_shared[find_sorted(self._vocabulary, shingles)] = True
        shingle_ids = self._numbers[
            concat_ranges(self._offsets[members], self._offsets[members + 1])
        ]
        return segment_sums(
            is_shared[shingle_ids], lengths_to_offsets(self.sizes[members])
        )


def _search_tile(tile: pa.Table, forest: LshForest, shingle_words: int) -> pa.Table:
    """Return the link count and spanning star centre for each linked document in a tile."""
    ids, copies, is_home = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "at_home")
    )
    shingle_sets = compute_shingle_sets(Words(Texts(tile["text"])), shingle_words)
    labels = forest.labels(shingle_sets)
    indexed_rows = np.flatnonzero(tile["resides"].to_numpy())
    tries = Tries(forest, labels[indexed_rows])
    index = _CandidateIndex([shingle_sets[row] for row in indexed_rows])
    numerator, denominator = forest.threshold_ratio()
    in_core = tile["in_core"].to_numpy()[indexed_rows]

    link_counts = np.zeros(len(ids), np.int64)
    centres = ids.copy()
    for probe in np.flatnonzero(tile["visits"].to_numpy()):
        size = len(shingle_sets[probe])
        min_sizes = np.minimum(index.sizes, size)
        max_sizes = np.maximum(index.sizes, size)
        eligible = min_sizes * denominator >= max_sizes * numerator
        if is_home[probe]:
            eligible &= in_core | (ids[indexed_rows] < ids[probe])
        if not eligible.any():
            continue
        candidates = tries.candidates(labels[probe], eligible)
        overlaps = index.overlaps(shingle_sets[probe], candidates)
        union_sizes = size + index.sizes[candidates] - overlaps
        matches = indexed_rows[
            candidates[overlaps * denominator >= union_sizes * numerator]
        ]
        link_counts[probe] += copies[matches].sum()
        link_counts[matches] += copies[probe]
        centres_to_merge = centres[np.append(matches, probe)]
        centres[np.isin(centres, centres_to_merge)] = centres_to_merge.min()
    return pa.table({"doc_id": ids, "links": link_counts, "centre": centres}).filter(
        link_counts > 0
    )
