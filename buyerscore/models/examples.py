"""Training data preparation that speeds up iterative estimators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscore.distributed.scratch import materialize_and_observe

_ROWS_PER_PARTITION = 250_000


def deduplicate_with_weights(examples: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct examples, with their frequency as ``weight``, and the distinct count.

    Estimators scan their input dozens of times, so deduplicating once pays off. The result is
    partitioned and sorted by its values, which makes a fit independent of the input row order.
    """
    weighted = examples.groupBy(*examples.columns).agg(
        F.count("*").cast("double").alias("weight")
    )
    materialized, distinct_count = materialize_and_observe(weighted, F.count("*"))
    repartitioned = materialized.repartition(
        distinct_count // _ROWS_PER_PARTITION + 1, *examples.columns
    )
    return repartitioned.sortWithinPartitions(*examples.columns), distinct_count
