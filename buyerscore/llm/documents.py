"""Schema normalisation, deduplication and sampling helpers for document DataFrames."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and malformed UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` cast to long, the sanitized non-null ``text``, and ``extra_cols``."""
    return docs.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text"), *extra_cols
    )


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def text_hash() -> Column:
    """Hash the text as a tie-breaker for rows with the same ``doc_id``. The lowest hash is kept."""
    return F.xxhash64(sanitized_text())


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deterministically keep one row per ``doc_id``, dropping rows with a null id.

    The result is partitioned by ``doc_id``, so joining on it does not shuffle the texts again.
    """
    other_cols = (
        f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"
    )
    window = Window.partitionBy("doc_id").orderBy(
        text_hash(), F.to_json(F.struct(*other_cols))
    )
    row_num_col = "_" * (1 + max(map(len, docs.columns)))
    ranked_df = docs.filter("doc_id IS NOT NULL").withColumn(
        row_num_col, F.row_number().over(window)
    )
    return ranked_df.filter(F.col(row_num_col) == 1).drop(row_num_col)


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text bytes for a classifier's training sample."""

    documents: int
    text_bytes: int

    def draw(self, labelled_df: DataFrame) -> DataFrame:
        """Sample whole documents up to the limits, in order of a new pseudo-random ``draw`` column.

        Duplicate rows count once. The sample does not depend on the input partitioning.
        """
        hashed_df = labelled_df.filter(
            F.octet_length("text") <= self.text_bytes
        ).withColumn("draw", F.xxhash64(*labelled_df.columns))
        sizes_df = hashed_df.select(
            "draw", F.octet_length("text").alias("size")
        ).distinct()
        candidates = sizes_df.orderBy("draw").limit(self.documents).collect()
        sample_size = sum(
            total <= self.text_bytes
            for total in accumulate(row.size for row in candidates)
        )
        if not sample_size:
            return hashed_df.limit(0)
        return hashed_df.filter(
            F.col("draw") <= candidates[sample_size - 1].draw
        ).distinct()
