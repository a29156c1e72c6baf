"""Queries that run the corpus operators with production parameters on a directory of input tables.

Each query is a function of ``(spark, data_dir)`` that returns one row per document. Texts, spans
and token ids are returned as SHA-256 digests, so that whole runs can be compared cheaply. The
classifiers train on all but one fold of the documents, and mark that fold as ``held_out``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerscore.llm.byte_bpe import decode, encode
from buyerscore.llm.exact_dedup import find_exact_duplicates
from buyerscore.llm.inputs import (
    is_language_holdout,
    read_documents,
    read_tokenizer,
    read_training_labels,
    is_toxicity_holdout,
)
from buyerscore.llm.jaccard_join import jaccard_join
from buyerscore.llm.language_id import identify_languages, train_language_model
from buyerscore.llm.line_frequency import remove_frequent_lines
from buyerscore.llm.mixing import compute_sample_counts
from buyerscore.llm.secret_scan import INFERRED, PATTERNS, infer_formats, scan_secrets
from buyerscore.llm.substring_dedup import remove_repeated_passages
from buyerscore.llm.suffix_dedup import remove_repeated_bytes
from buyerscore.llm.text_measures import fails_base_rules, text_measures
from buyerscore.llm.toxicity import score_toxicity, train_toxicity_model


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each text's secrets as ``kind:start:end``, with counts and a base-pattern span digest."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    docs = read_documents(spark, data_dir)
    return scan_secrets(docs, infer_formats(docs)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans(INFERRED)).cast("long").alias("n_inferred"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each text after removing 100-byte substrings that occur earlier in the corpus."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's predicted language and its probability."""
    docs = read_documents(spark, data_dir)
    model = train_language_model(docs.filter(~is_language_holdout()))
    return identify_languages(docs, model).select(
        "doc_id", is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and flag the document to keep in each group."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix 1.5 times the size of the corpus."""
    return compute_sample_counts(read_documents(spark, data_dir)).selectExpr(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each text against the length, diversity and per-source boilerplate filters."""
    docs_with_metrics = read_documents(spark, data_dir).withColumn(
        "measures", text_measures()
    )
    base_failed = fails_base_rules(F.col("document.measures"))
    return remove_frequent_lines(docs_with_metrics).select(
        "document.doc_id",
        "document.measures.*",
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        "n_removed_lines",
        "n_removed_words",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each text after removing 13-word windows that occur in an earlier document."""
    return remove_repeated_passages(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard >= 0.8 on 5-word shingles."""
    clusters = jaccard_join(read_documents(spark, data_dir))
    return clusters.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's toxicity probability and number of offending sentences."""
    docs = read_documents(spark, data_dir)
    model = train_toxicity_model(docs, read_training_labels(spark, data_dir))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_toxicity_holdout().alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
        F.expr("bigint(size(sentences)) AS n_offending"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each text's token count, with digests of its token ids and decoded bytes."""
    tokenizer = read_tokenizer(tokenizer_dir)
    return decode(
        encode(read_documents(spark, data_dir), tokenizer), tokenizer
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
