"""Mixes sources to target weights by weighted sampling without replacement, in plain Spark SQL.

Each source gets a word budget and first contributes as many full epochs of its documents as fit.
The rest of the budget is filled in the order of exponential keys divided by the documents'
quality weights, which is a weighted random order (Efraimidis and Spirakis, "Weighted random
sampling with a reservoir", 2006).

No task sorts a whole source. Its keys are bucketed into narrow bands, a prefix sum is computed over
the band totals, and each band then continues that running sum independently. The result is one
cutoff key per source, so selection does not sort or shuffle the texts themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyerscore.distributed.scratch import materialize
from buyerscore.distributed.skew import HotKeys, lookup_join
from buyerscore.llm.documents import SYMBOLS, sanitized_text, word_count

_LEAST_QUALITY, _MOST_QUALITY = 1e-9, 1e9


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for the data mix.

    ``weights`` are assigned round-robin to the sources, sorted by code point with null last. The
    total word budget is ``budget`` times the corpus word count. Each source is capped at
    ``max_epochs`` times its own word count, and the excess is redistributed to the others by weight.
    """

    weights: tuple[float, ...] = (3, 1, 2)
    budget: float = 1.5
    max_epochs: float = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.weights
            or min(self.weights) <= 0
            or self.budget < 0
            or self.max_epochs <= 0
        ):
            raise ValueError(
                "weights and max_epochs must be positive, and budget not negative"
            )


def text_quality() -> Column:
    """Score text quality: 1 for plain prose, 0.5 when one byte in fifty is a markup symbol."""
    num_symbols = F.regexp_count(sanitized_text(), F.lit(f"[{SYMBOLS}]"))
    return 1 / (1 + 50.0 * num_symbols / (F.octet_length(sanitized_text()) + 1))


def compute_sample_counts(
    docs: DataFrame, config: MixConfig = MixConfig(), quality: Column | None = None
) -> DataFrame:
    """Compute how many times each document is sampled into the mix.

    Returns one row per input row: the struct ``document`` with all input columns, its ``size`` in
    words, the ``source_size`` and ``target`` of its ``source``, and its ``copies``. A source misses
    its target by at most half a document. The result is deterministic.

    ``quality`` is an expression over ``docs``, by default ``text_quality``. Documents with null or
    non-positive quality are sampled last. A null text has no words, and null sources form their own
    group. Rows with the same id (possibly null), text and quality tie and are sampled together.
    """
    keyed_docs = _add_sampling_keys(
        docs, config.seed, text_quality() if quality is None else quality
    )
    doc_sizes = materialize(keyed_docs.drop("document"))
    targets = materialize(_compute_source_targets(doc_sizes, config))
    sampling_plan = materialize(
        targets.join(_find_cutoff_keys(doc_sizes, targets), "source", "left")
    )
    return lookup_join(
        keyed_docs, sampling_plan, "source", hot=HotKeys(doc_sizes, "source")
    ).selectExpr(
        "document",
        "size",
        "source_size",
        "target",
        "int(epochs + IF(key <= last_key, 1, 0)) AS copies",
    )


def mix_sources(
    docs: DataFrame, config: MixConfig = MixConfig(), quality: Column | None = None
) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, by its count from ``compute_sample_counts``."""
    sample_counts = compute_sample_counts(docs, config, quality)
    return sample_counts.selectExpr(
        "document", "explode(array_repeat(0, copies))"
    ).select("document.*")


def _add_sampling_keys(docs: DataFrame, seed: int, quality: Column) -> DataFrame:
    """Add each row's word count, sampling key, and a source name that sorts nulls last."""
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", sanitized_text()), 12
    )
    filled_quality = F.coalesce(F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(0.0))
    weight = F.least(
        F.greatest(filled_quality, F.lit(_LEAST_QUALITY)), F.lit(_MOST_QUALITY)
    )
    return docs.select(
        F.struct("*").alias("document"),
        F.expr("coalesce('0' || string(source), '1') AS source"),
        word_count(sanitized_text()).alias("size"),
        (-F.ln((hash_bits + 0.5) / 2.0**52) / weight).alias("key"),
    )


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target as full ``epochs`` plus a ``remainder`` in words.

    Uses water-filling: sources reach their caps in order of cap / weight. The words allocated per
    unit of weight are the maximum, over all k, of what the remaining sources would get if the first
    k were capped. The unpartitioned windows process only one row per source.
    """
    weights_sql = ", ".join(f"{float(weight)!r}D" for weight in config.weights)
    weight_index_sql = (
        f"(row_number() OVER (ORDER BY source) - 1) % {len(config.weights)}"
    )
    window_sql = "ORDER BY cap / weight, source ROWS BETWEEN"
    return (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .selectExpr(
            "*",
            f"array({weights_sql})[{weight_index_sql}] AS weight",
            f"source_size * {float(config.max_epochs)!r}D AS cap",
            f"sum(source_size) OVER () * {float(config.budget)!r}D AS budget",
        )
        .selectExpr(
            "*",
            f"sum(cap) OVER ({window_sql} UNBOUNDED PRECEDING AND CURRENT ROW) - cap AS held",
            f"""sum(weight) OVER () + weight
                - sum(weight) OVER ({window_sql} UNBOUNDED PRECEDING AND CURRENT ROW) AS free""",
        )
        .selectExpr(
            "source",
            "source_size",
            "least(cap, weight * max((budget - held) / free) OVER ()) AS target",
        )
        .selectExpr(
            "*", "coalesce(floor(try_divide(target, source_size)), 0) AS epochs"
        )
        .selectExpr("*", "target - epochs * source_size AS remainder")
    )


def _find_cutoff_keys(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the key at which each source's cumulative word count is closest to its remainder."""
    # Regardless of the weights, a band this narrow holds under one partition's share of its source.
    bands_per_doubling = int(
        doc_sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_sizes = (
        doc_sizes.groupBy("source", "key")
        .agg(F.sum("size").alias("size"))
        .withColumn("band", F.floor(F.log2("key") * bands_per_doubling))
    )
    band_window = Window.partitionBy("source").orderBy("band")
    eligible_bands = (
        key_sizes.groupBy("source", "band")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(band_window) - F.col("words"))
        .join(targets, "source")
        .selectExpr("source", "band", "remainder - before AS room")
        .filter("room > 0")
    )
    return (
        key_sizes.join(eligible_bands, ["source", "band"])
        .selectExpr(
            "*", "sum(size) OVER (PARTITION BY source, band ORDER BY key) AS so_far"
        )
        .filter("so_far - size / 2 <= room")
        .groupBy("source")
        .agg(F.max("key").alias("last_key"))
    )
