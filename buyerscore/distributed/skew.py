"""Hot key detection and salting to mitigate data skew."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"

# A key is hot if it has more rows than an average shuffle partition. That threshold, as a fraction
# of all rows, is clamped to these bounds, so there are at most 50,000 hot keys.
_LEAST_HOT_SHARE = 0.00002
_GREATEST_HOT_SHARE = 0.002

# Column types hashed into the salt. Doubles are excluded because floating-point sums can differ
# between task attempts.
_DETERMINISTIC_TYPES = ("string", "int", "bigint", "date", "timestamp_ntz")

# A frequent-items sketch with n counters has a maximum error of 3.5 / n of the row count.
_FEWEST_COUNTERS = 10_000
_MOST_COUNTERS = 1_000_000
_SKETCH_MERGE_PARTITIONS = 256


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, which is based on file sizes and overestimates joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a frame's size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find values whose row count ``estimate`` is at least ``min_share`` of the non-null ``total``.

    Runs in one pass with a fixed-size sketch per task. The error is at most 0.035% of the total,
    and lower when ``min_share`` requires it. Sketches are merged in two stages so that no single
    task has to merge one from every input split.
    """
    num_counters = min(max(int(10 / min_share), _FEWEST_COUNTERS), _MOST_COUNTERS)
    merge_bucket = F.spark_partition_id() % _SKETCH_MERGE_PARTITIONS
    return (
        df.filter(F.isnotnull(column))
        .select(column, merge_bucket.alias("merger"))
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate({column}, {num_counters}) AS sketch"),
            F.expr("count(*) AS total"),
        )
        # Group by a constant to skip the merge on empty input, where a global aggregate would fail.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.expr("sum(total) AS total"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {int(2 / min_share)})) AS ({column}, estimate)",
            "total",
        )
        .filter(F.col("estimate") >= F.col("total") * min_share)
    )


class HotKeys:
    """Lazily detects and salts the values of ``key`` that have too many rows for one task.

    A row's salt is a hash of its contents and its input partition ID. This distributes even
    identical rows and, unlike a random salt, is deterministic across task retries.
    """

    def __init__(self, df: DataFrame, key: str) -> None:
        self._rows = df
        self._key = key
        self._salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    @cached_property
    def values(self) -> list:
        """The hot key values. Empty for broadcast-sized input, which cannot overload a task."""
        if fits_broadcast(self._rows):
            return []
        min_share = min(max(1 / self._salts, _LEAST_HOT_SHARE), _GREATEST_HOT_SHARE)
        return [
            row[0]
            for row in find_frequent_values(self._rows, self._key, min_share).collect()
        ]

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return F.col(self._key).isin(self.values)

    def spread(self, df: DataFrame) -> DataFrame:
        """Salt rows with a hot or null key, since null keys also hash to a single partition."""
        hash_cols_sql = "".join(
            f", `{name}`" for name, dtype in df.dtypes if dtype in _DETERMINISTIC_TYPES
        )
        salt = F.expr(f"pmod(hash(spark_partition_id(){hash_cols_sql}), {self._salts})")
        return df.withColumn(
            SALT, F.when(self.is_hot() | F.isnull(self._key), salt).otherwise(0)
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate hot key rows once per salt value to match the salted side of the join."""
        max_salt = F.when(self.is_hot(), self._salts - 1).otherwise(0)
        return df.withColumn(SALT, F.explode(F.sequence(F.lit(0), max_salt)))


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join skewed ``facts`` to a ``lookup`` table that has few rows per key.

    The lookup is broadcast if its estimated size is small enough. Otherwise a shuffle join is
    used, salting the hot values of the first join key. Pass ``hot`` to reuse hot key detection
    across joins, or to run it on a DataFrame that is cheaper to compute than ``facts``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the replicated rows of the lookup")
    join_keys = [on] if isinstance(on, str) else on
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), join_keys, how)
    hot = hot or HotKeys(facts, join_keys[0])
    return (
        hot.spread(facts)
        .join(hot.replicate(lookup), [*join_keys, SALT], how)
        .drop(SALT)
    )
