"""Pipeline that turns raw documents into a tokenized training mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table
directory. Every stage but the last returns rows of ``docs`` with all columns unchanged, regardless
of their names. All stages treat null text as empty, accept text of any length, and return an empty
table for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerscore.distributed.scratch import materialize
from buyerscore.llm.byte_bpe import encode
from buyerscore.llm.documents import deduplicate_by_id
from buyerscore.llm.exact_dedup import find_exact_duplicates
from buyerscore.llm.inputs import read_documents, read_tokenizer, read_training_labels
from buyerscore.llm.jaccard_join import jaccard_join
from buyerscore.llm.mixing import mix_sources
from buyerscore.llm.toxicity import toxicity, train_toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with toxicity below 0.5, using a model trained on the labelled data in ``sf_dir``.

    Scores depend only on the text, so null ids and duplicate rows get no special handling.
    """
    model = train_toxicity_model(
        read_documents(spark, sf_dir), read_training_labels(spark, sf_dir)
    )
    return docs.filter(toxicity(model)["score"] < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the document with the largest id.

    Rows with a null id are dropped, and at most one row is kept per id.
    """
    return _select_retained_docs(docs, find_exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (Jaccard threshold 0.8).

    Rows with a null id are dropped, and at most one row is kept per id.
    """
    return _select_retained_docs(docs, jaccard_join(docs).filter("doc_id = class_id"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the default source weights, emitting each row zero, one or two times.

    Null is treated as a separate source, and duplicate rows are sampled equally often.
    """
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and ``n_tokens`` for each row, including duplicates."""
    return encode(docs, read_tokenizer()).selectExpr(
        "*", "bigint(size(ids)) AS n_tokens"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _select_retained_docs(docs: DataFrame, retained_ids: DataFrame) -> DataFrame:
    return (
        deduplicate_by_id(docs)
        .join(retained_ids.select("doc_id"), "doc_id", "left_semi")
        .to(docs.schema)
    )
