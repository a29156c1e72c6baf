"""Input readers and holdout splits for the built-in corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerscore.llm.byte_bpe import BytePairModel
from buyerscore.sources.tables import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def is_language_holdout() -> Column:
    """Return a predicate for the third of documents held out from language model training."""
    return F.expr("crc32(string(doc_id)) % 3 <=> 1")


def is_toxicity_holdout() -> Column:
    """Return a predicate for the fifth of documents held out from toxicity model training."""
    return F.expr("crc32(string(doc_id)) % 5 <=> 0")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table (``doc_id`` and ``toxic``), excluding the holdout set."""
    return spark.read.parquet(table_path(data_dir, "labels")).filter(
        ~is_toxicity_holdout()
    )


def read_tokenizer(folder: str | None = None) -> BytePairModel:
    """Load the multilingual 50k tokenizer from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"name the folder that holds {RANK_FILE}, or set TOKENIZER_DIR"
        )
    return BytePairModel.from_rank_file(os.path.join(folder, RANK_FILE))
