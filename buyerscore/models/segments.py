"""Behavioural segmentation of active customers using k-means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from buyerscore.distributed.scratch import materialize
from buyerscore.distributed.skew import lookup_join
from buyerscore.functions.numbers import double_literal_sql
from buyerscore.models.examples import deduplicate_with_weights
from buyerscore.schemas import DOUBLE, INT, CUSTOMER_KEY, build_schema
from buyerscore.sources.stored_table import StoredTable
from buyerscore.sources.tables import create_small_dataframe

_FEATURE_EXPRESSIONS = {
    "log_shipments": "ln(last_30_days_shipment)",
    "prepaid_share": "try_divide(last_30_days_prepaid_orders, last_30_days_shipment)",
    "return_rate": "try_divide(last_30_days_is_return_shipment, last_30_days_shipment)",
    "recency": "last_30_days_recency",
}

_VECTOR_TYPE = ArrayType(DOUBLE)
_CENTROIDS_SCHEMA = build_schema(
    segment=INT, centre=_VECTOR_TYPE, means=_VECTOR_TYPE, deviations=_VECTOR_TYPE
)


def _build_clustering_features(features: DataFrame) -> DataFrame:
    """Compute the four clustering features, keeping active customers for whom all are finite."""
    is_finite = " AND ".join(
        f"abs({name}) < DOUBLE('inf')" for name in _FEATURE_EXPRESSIONS
    )
    return (
        features.filter(f"{CUSTOMER_KEY} IS NOT NULL AND last_30_days_shipment >= 1")
        .selectExpr(
            CUSTOMER_KEY,
            *(f"{sql} AS {name}" for name, sql in _FEATURE_EXPRESSIONS.items()),
        )
        .filter(is_finite)
    )


def _standardize(
    points: DataFrame, means: Sequence[float], stddevs: Sequence[float]
) -> DataFrame:
    return points.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(
                _FEATURE_EXPRESSIONS, means, stddevs, strict=True
            )
        }
    )


def _squared_distance_sql(centroid: Sequence[str]) -> str:
    return " + ".join(
        f"pow({name} - {coord}, 2)"
        for name, coord in zip(_FEATURE_EXPRESSIONS, centroid, strict=True)
    )


class SegmentModel:
    """Persisted scaling parameters and centroids, used to segment customers in later runs."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._centres = StoredTable(spark, path, _CENTROIDS_SCHEMA)

    def fit(
        self, features: DataFrame, num_segments: int = 6, seed: int = 1
    ) -> SegmentModel:
        """Fit the centroids. Segments are numbered in ascending order of shipment volume."""
        points = _build_clustering_features(features).drop(CUSTOMER_KEY)
        # Floating-point sums depend on row order, so round them to keep tie-breaking deterministic.
        means, stddevs = points.select(
            F.array(*(F.round(F.avg(name), 10) for name in _FEATURE_EXPRESSIONS)),
            F.array(
                *(F.round(F.stddev_pop(name), 10) for name in _FEATURE_EXPRESSIONS)
            ),
        ).first()
        weighted, distinct_count = deduplicate_with_weights(points)
        centroids = [[0.0] * len(_FEATURE_EXPRESSIONS)]
        if distinct_count > 1:
            vectors = _standardize(weighted, means, stddevs).withColumn(
                "features", array_to_vector(F.array(*_FEATURE_EXPRESSIONS))
            )
            estimator = KMeans(
                k=min(num_segments, distinct_count),
                seed=seed,
                weightCol="weight",
                tol=0.01,
            )
            # KMeans fails if initialization finds too few centroids, so run one step per segment.
            estimator.setInitSteps(num_segments)
            centroids = sorted(
                centroid.tolist()
                for centroid in estimator.fit(vectors).clusterCenters()
            )
        rows = [
            (segment, centroid, means, stddevs)
            for segment, centroid in enumerate(centroids)
        ]
        self._centres.replace(
            create_small_dataframe(features.sparkSession, rows, _CENTROIDS_SCHEMA),
            "fit",
        )
        return self

    def assign(self, features: DataFrame) -> DataFrame:
        """Return each customer's nearest ``segment``, its size and distance to its members' mean."""
        centroids = sorted(self._centres.read().collect())
        distances_sql = ", ".join(
            _squared_distance_sql([double_literal_sql(coord) for coord in row.centre])
            for row in centroids
        )
        assignments = (
            _standardize(
                _build_clustering_features(features),
                centroids[0].means,
                centroids[0].deviations,
            )
            .withColumn("distances", F.expr(f"array({distances_sql})"))
            .selectExpr(
                "*",
                "INT(array_position(distances, array_min(distances))) - 1 AS segment",
            )
        )
        segment_stats = assignments.groupBy("segment").agg(
            F.count("*").alias("segment_size"),
            *(F.avg(name).alias(f"mean_{name}") for name in _FEATURE_EXPRESSIONS),
        )
        squared_distance = _squared_distance_sql(
            [f"mean_{name}" for name in _FEATURE_EXPRESSIONS]
        )
        return lookup_join(
            assignments, materialize(segment_stats), "segment"
        ).selectExpr(
            CUSTOMER_KEY,
            "segment",
            "segment_size",
            f"sqrt({squared_distance}) AS centre_distance",
        )
