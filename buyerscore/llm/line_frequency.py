"""Removes boilerplate lines by per-host frequency and rejects documents with little other content.

Menus, footers and notices repeat across the pages of a site, while its content does not. Only line
hashes are counted and shuffled. The texts are shuffled only if the caller reads ``clean_text``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerscore.distributed.scratch import materialize
from buyerscore.distributed.skew import lookup_join
from buyerscore.llm.documents import sanitized_text


@dataclass(frozen=True)
class LineThresholds:
    """Thresholds for removing boilerplate lines and rejecting documents.

    A line is removed if it occurs in more than ``max_documents`` of a host's documents and in more
    than ``max_share`` of them. A document with lines removed is rejected if it retains fewer than
    ``min_words`` words, or less than ``min_share`` of its original words.
    """

    max_documents: int = 10
    max_share: float = 0.001
    min_words: int = 20
    min_share: float = 0.25


def remove_frequent_lines(
    docs: DataFrame, host_col: str = "source", limits: LineThresholds = LineThresholds()
) -> DataFrame:
    """Remove lines whose document frequency per ``host_col`` value exceeds the limits.

    Lines are compared after lowercasing, replacing numbers with 0 and collapsing whitespace. Blank
    lines are always kept. Returns one row per input row: the struct ``document`` with all input
    columns, ``clean_text``, ``n_removed_lines``, ``n_removed_words`` and the ``kept`` flag.

    A null text is treated as empty, so it is kept with nothing removed. Null hosts form their own
    group. Rows with the same id (possibly null), host and text count as one document and get the
    same result.
    """
    keyed_docs = docs.select(
        F.struct("*").alias("document"),
        F.xxhash64(F.isnull(host_col), host_col).alias("host"),
        F.xxhash64("doc_id").alias("id"),
        sanitized_text().alias("text"),
    ).withColumn("version", F.xxhash64("host", "text"))
    doc_summaries = materialize(
        keyed_docs.select("id", "version", "host", _lines().alias("lines"))
        .dropDuplicates(["id", "version"])
        .withColumn(
            "words", F.expr("aggregate(lines, 0L, (total, line) -> total + line.words)")
        )
    )
    lines = doc_summaries.selectExpr(
        "id", "version", "words", "posexplode(lines) AS (position, line)"
    ).withColumn("hash", F.col("line.hash"))
    frequent_lines = materialize(_find_frequent_lines(doc_summaries, limits))
    removals = (
        lookup_join(lines.filter("line.words > 0"), frequent_lines, "hash", "left_semi")
        .groupBy("id", "version", "words")
        .agg(
            F.collect_list("position").alias("positions"),
            F.sum("line.words").alias("lost"),
        )
    )

    remaining_words = F.col("words") - F.col("lost")
    has_enough_words = (remaining_words >= limits.min_words) & (
        remaining_words >= F.col("words") * limits.min_share
    )
    return keyed_docs.join(removals, ["id", "version"], "left").select(
        "document",
        F.coalesce(_drop_lines(), "text").alias("clean_text"),
        F.expr("bigint(coalesce(array_size(positions), 0)) AS n_removed_lines"),
        F.expr("coalesce(lost, 0) AS n_removed_words"),
        F.coalesce(has_enough_words, F.lit(True)).alias("kept"),
    )


def _lines() -> Column:
    """Return a hash scoped to ``host`` and a word count for each normalized line of ``text``."""
    masked_text = F.regexp_replace(F.lower("text"), "[0-9]+", "0")
    normalized_text = F.regexp_replace(
        masked_text, r"[ \t\x0B-\x0D]{2,}|[\t\x0B-\x0D]", " "
    )
    normalized_lines = F.transform(
        F.split(normalized_text, "\n"), lambda line: F.trim(line)
    )

    def summarize_line(line: Column) -> Column:
        num_spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
        num_words = F.when(line == "", 0).otherwise(num_spaces + 1)
        return F.struct(
            F.xxhash64("host", line).alias("hash"), num_words.alias("words")
        )

    return F.transform(normalized_lines, summarize_line)


def _find_frequent_lines(doc_summaries: DataFrame, limits: LineThresholds) -> DataFrame:
    """Return the hashes of lines that exceed both frequency limits within their host."""
    candidate_lines = materialize(
        doc_summaries.select(
            "host", F.explode(F.array_distinct("lines.hash")).alias("hash")
        )
        .groupBy("host", "hash")
        .agg(F.count("*").alias("documents"))
        .filter(F.col("documents") > limits.max_documents)
    )
    host_counts = doc_summaries.groupBy("host").agg(
        F.count("*").alias("host_documents")
    )
    return (
        lookup_join(candidate_lines, host_counts, "host", "inner")
        .filter(F.col("documents") > F.col("host_documents") * limits.max_share)
        .select("hash")
    )


def _drop_lines() -> Column:
    """Drop the lines at ``positions`` from ``text``. The outer lambda avoids repeated splits."""
    return F.expr(r"""transform(array(split(text, '\n')), lines -> array_join(
            transform(array_except(sequence(0, size(lines) - 1), positions), at -> lines[at]), '\n'
        ))[0]""")
