"""Customer-seller analytics: customer mix, return ring detection and return rate attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscore.distributed.components import connected_components
from buyerscore.distributed.scratch import materialize, materialize_and_observe
from buyerscore.distributed.skew import HotKeys, lookup_join
from buyerscore.functions.numbers import double_literal_sql
from buyerscore.operators.shipments import (
    to_activity,
    filter_recent_window,
    get_shipment_activity,
    filter_valid_shipments,
)
from buyerscore.run import Run
from buyerscore.schemas import CUSTOMER_KEY
from buyerscore.scorecard import BAD, FINE, GOOD

SELLER = "company_id"

# Slight over-relaxation reduces the number of iterations. Any factor in (0, 2) converges.
_OVER_RELAXATION = 1.15


def compute_customer_mix(
    shipments: DataFrame, history: DataFrame, run: Run
) -> DataFrame:
    """Count recent customers by category and sum bad customers' cash on delivery, per seller."""
    recent_activity = filter_recent_window(
        get_shipment_activity(shipments, "cod"), run
    ).filter(F.isnotnull(SELLER))
    pairs = recent_activity.groupBy(SELLER, CUSTOMER_KEY).agg(
        F.sum("shipments").alias("shipments"),
        F.expr("sum(IF(cod = 1, value, NULL)) AS cod_value"),
    )
    categories = (GOOD, FINE, BAD)
    rated_customers = history.select(CUSTOMER_KEY, "rating_category").filter(
        F.col("rating_category").isin(*categories)
    )
    return (
        lookup_join(
            pairs,
            rated_customers,
            CUSTOMER_KEY,
            hot=HotKeys(recent_activity, CUSTOMER_KEY),
        )
        .groupBy(SELLER)
        .agg(
            F.sum("shipments").alias("shipments"),
            F.count(CUSTOMER_KEY).alias("customers"),
            *(
                F.expr(
                    f"count_if(rating_category = '{name}') AS {name.lower()}_customers"
                )
                for name in categories
            ),
            F.expr(
                f"count({CUSTOMER_KEY}) - count(rating_category) AS unrated_customers"
            ),
            F.expr(
                f"coalesce(sum(IF(rating_category = '{BAD}', cod_value, 0)), 0) AS bad_cod_value"
            ),
        )
    )


def aggregate_customer_seller_pairs(shipments: DataFrame) -> DataFrame:
    """Count valid shipments and returns per customer-seller pair, including undated shipments."""
    return (
        to_activity(filter_valid_shipments(shipments))
        .filter(f"{CUSTOMER_KEY} IS NOT NULL AND {SELLER} IS NOT NULL")
        .groupBy(CUSTOMER_KEY, SELLER)
        .agg(F.sum("shipments").alias("shipments"), F.sum("returned").alias("returned"))
    )


def detect_return_rings(
    pairs: DataFrame, min_shipments: int = 3, min_return_rate: float = 0.8
) -> DataFrame:
    """Assign customers to rings, the connected components of pairs with high return rates.

    The graph has only seller nodes: each customer's sellers are linked to the one with the lowest ID.
    """
    high_return_pairs = materialize(
        pairs.filter(
            f"shipments >= {min_shipments} AND returned / shipments >= {min_return_rate}D"
        )
    )
    customers = high_return_pairs.groupBy(CUSTOMER_KEY).agg(
        F.min(SELLER).alias("node"), F.sum("returned").alias("returned")
    )
    edges = lookup_join(
        high_return_pairs.select(CUSTOMER_KEY, SELLER),
        customers.select(CUSTOMER_KEY, "node"),
        CUSTOMER_KEY,
        "inner",
    )
    seller_components = connected_components(
        edges.selectExpr(f"{SELLER} AS a", "node AS b")
    )
    ring_members = materialize(
        lookup_join(customers, seller_components, "node").selectExpr(
            CUSTOMER_KEY, "coalesce(component, node) AS ring_id", "returned"
        )
    )
    ring_stats = (
        ring_members.unionByName(
            seller_components.selectExpr("component AS ring_id", "node"), True
        )
        .groupBy("ring_id")
        .agg(
            F.count(CUSTOMER_KEY).alias("ring_customers"),
            (F.count("node") + 1).alias("ring_sellers"),
            F.sum("returned").alias("ring_returns"),
        )
    )
    return lookup_join(ring_members, ring_stats, "ring_id", "inner").select(
        CUSTOMER_KEY, *ring_stats.columns
    )


def fit_return_effects(
    pairs: DataFrame,
    shrinkage: float = 10,
    tolerance: float = 0.0009,
    max_iterations: int = 200,
) -> DataFrame:
    """Estimate customer and seller effects on the return rate, relative to the global mean.

    Fits a ridge regression by alternating least squares until no seller effect would change by
    more than ``tolerance``. Neither set of effects is collected to the driver.
    """
    pairs, global_mean = materialize_and_observe(
        pairs, F.expr("sum(returned) / sum(shipments)")
    )
    hot_keys = {key: HotKeys(pairs, key) for key in (CUSTOMER_KEY, SELLER)}

    def fit_effects(
        group_key: str, fixed_key: str, fixed_effects: DataFrame | None
    ) -> DataFrame:
        if fixed_effects is None:
            pairs_with_effects = pairs.withColumn("effect", F.lit(0.0))
        else:
            effects = fixed_effects.select(fixed_key, "effect")
            pairs_with_effects = lookup_join(
                pairs, effects, fixed_key, "inner", hot_keys[fixed_key]
            )
        residual_sql = (
            f"sum(returned - shipments * ({double_literal_sql(global_mean)} + effect))"
        )
        return pairs_with_effects.groupBy(group_key).agg(
            F.expr("sum(shipments) AS shipments"),
            F.expr("sum(returned) / sum(shipments) AS raw_return_rate"),
            F.expr(
                f"{residual_sql} / (sum(shipments) + {double_literal_sql(shrinkage)}) AS effect"
            ),
        )

    seller_effects = None
    for _ in range(max_iterations):
        customer_effects = materialize(
            fit_effects(CUSTOMER_KEY, SELLER, seller_effects)
        )
        updated_effects, max_delta = materialize_and_observe(
            _update_seller_effects(
                fit_effects(SELLER, CUSTOMER_KEY, customer_effects), seller_effects
            ),
            F.expr("max(abs(move))"),
        )
        if seller_effects is not None and (max_delta or 0) <= tolerance:
            return _label_party_effects(
                "customer", CUSTOMER_KEY, customer_effects
            ).union(_label_party_effects("seller", SELLER, seller_effects))
        seller_effects = updated_effects
    raise RuntimeError(
        f"the effects still moved by {max_delta} after {max_iterations} passes"
    )


def _update_seller_effects(
    refitted_effects: DataFrame, previous_effects: DataFrame | None
) -> DataFrame:
    """Update seller effects with over-relaxation, storing the unrelaxed delta in ``move``."""
    if previous_effects is None:
        return refitted_effects.withColumn("move", F.col("effect"))
    return (
        refitted_effects.join(
            previous_effects.selectExpr(SELLER, "effect AS effect_before"), SELLER
        )
        .withColumn("move", F.expr("effect - effect_before"))
        .withColumn(
            "effect",
            F.expr(f"effect_before + {double_literal_sql(_OVER_RELAXATION)} * move"),
        )
    )


def _label_party_effects(
    party_kind: str, key_column: str, effects: DataFrame
) -> DataFrame:
    label_exprs = (
        f"'{party_kind}' AS party_kind",
        f"CAST({key_column} AS STRING) AS party_key",
    )
    return effects.selectExpr(*label_exprs, "shipments", "raw_return_rate", "effect")
