"""Rating explainability: reason codes, change attribution, projections and weight sensitivity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscore.functions.numbers import double_literal_sql
from buyerscore.operators.features import (
    build_features_for_runs,
    build_historical_features,
)
from buyerscore.operators.scoring import (
    PRIOR_SCORE_WINDOW,
    RECENT_SCORE_WINDOW,
    SCORE_WINDOWS,
    apply_scorecard,
    prepare_historical_inputs,
    score_components,
    score_windows,
    finalize_ratings,
)
from buyerscore.run import Run
from buyerscore.schemas import CUSTOMER_KEY
from buyerscore.scorecard import COMPONENTS, DEFAULT_SCORECARD, Scorecard, Weights

# Scorecard input columns for both windows, grouped by the behaviour they measure.
_BEHAVIOURS = {
    "volume": [window.shipments for window in SCORE_WINDOWS],
    "recency": [window.recency for window in SCORE_WINDOWS],
    "prepayment": [window.prepaid_share for window in SCORE_WINDOWS],
    "tenure": [
        name for w in SCORE_WINDOWS for name in (w.loyalty, w.age, w.lifetime_shipments)
    ],
    "returns": [window.return_rate for window in SCORE_WINDOWS],
}
_FULL_COALITION = 2 ** len(_BEHAVIOURS) - 1


def compute_reason_codes(
    inputs: DataFrame, scorecard: Scorecard = DEFAULT_SCORECARD, top_n: int = 2
) -> DataFrame:
    """Return the ``top_n`` reasons for lost points in each customer's recent score."""
    loss_exprs = {
        name: f"{double_literal_sql(weight * scorecard.scale)} * (1 - {RECENT_SCORE_WINDOW.column(f'{name}_component')})"
        for name, weight in scorecard.weights._asdict().items()
    } | {"returns": RECENT_SCORE_WINDOW.column("return_penalty")}
    reason_structs = ", ".join(
        f"(round({loss}, 6) AS points_lost, {-index} AS precedence, '{name}' AS cause)"
        for index, (name, loss) in enumerate(loss_exprs.items())
    )
    top_reasons = f"slice(sort_array(array({reason_structs}), false), 1, {top_n})"
    return (
        score_windows(
            score_components(inputs, scorecard, [RECENT_SCORE_WINDOW]),
            scorecard,
            [RECENT_SCORE_WINDOW],
        )
        .selectExpr(
            CUSTOMER_KEY,
            f"IF({RECENT_SCORE_WINDOW.score} IS NULL, NULL, {top_reasons}) AS reasons",
        )
        .selectExpr(CUSTOMER_KEY, "posexplode_outer(reasons) AS (position, reason)")
        .selectExpr(
            CUSTOMER_KEY,
            "position + 1 AS reason_rank",
            "reason.cause",
            "reason.points_lost",
        )
        .filter("points_lost > 0")
    )


def project_ratings(
    activity: DataFrame,
    run: Run,
    days_ahead: Sequence[int] = (0, 7, 14, 21, 28),
    scorecard: Scorecard = DEFAULT_SCORECARD,
) -> DataFrame:
    """Project future ratings, assuming no new shipments are loaded. Lapsed customers are omitted.

    Existing shipments count as they would in each future run, even if dated after ``run``.
    """
    features = build_features_for_runs(
        activity, [run.days_later(days) for days in days_ahead]
    )
    return apply_scorecard(prepare_historical_inputs(features), scorecard).selectExpr(
        CUSTOMER_KEY, "as_of", "customer_rating", "rating_category", "benefit_limit"
    )


def build_weight_variants(
    base: Weights = Weights(), high_weight: float = 0.4, low_weight: float = 0.2
) -> dict[str, Weights]:
    """Return the base weights and, for each component, a variant that upweights it."""
    variants = {
        name: Weights(
            *(
                high_weight if component == name else low_weight
                for component in COMPONENTS
            )
        )
        for name in COMPONENTS
    }
    return {"base": base} | variants


def compare_weights(
    inputs: DataFrame,
    variants: Mapping[str, Weights],
    scorecard: Scorecard = DEFAULT_SCORECARD,
) -> DataFrame:
    """Summarize category transitions and benefit limits under each weight variant.

    Component scores do not depend on the weights, so one scan computes them for all variants.
    """
    weight_columns = [f"{name}_weight" for name in COMPONENTS]
    variant_structs = [
        F.struct(
            F.lit(name).alias("variant_name"),
            *(
                F.expr(f"{double_literal_sql(w)} AS {c}")
                for w, c in zip(weights, weight_columns, strict=True)
            ),
        )
        for name, weights in variants.items()
    ]
    per_variant = (
        apply_scorecard(inputs, scorecard)
        .withColumnRenamed("rating_category", "base_category")
        .select("*", F.inline(F.array(*variant_structs)))
    )
    return (
        finalize_ratings(
            score_windows(per_variant, scorecard, weight_columns=weight_columns),
            scorecard,
        )
        .withColumnRenamed("rating_category", "variant_category")
        .groupBy("variant_name", "base_category", "variant_category")
        .agg(
            F.count("*").alias("customers"),
            F.avg("customer_rating").alias("mean_rating"),
            F.sum("benefit_limit").alias("total_limit"),
        )
    )


def _shapley_weight_sql(bit_index: int) -> str:
    """Build SQL for a coalition's weight in the Shapley value of the behaviour at ``bit_index``."""
    num_behaviours = len(_BEHAVIOURS)
    weights_sql = ", ".join(
        double_literal_sql(1 / (num_behaviours * comb(num_behaviours - 1, n)))
        for n in range(num_behaviours)
    )
    is_member = f"getbit(coalition, {bit_index})"
    return f"array({weights_sql})[bit_count(coalition) - {is_member}] * (2 * {is_member} - 1)"


def _join_old_and_new_inputs(
    activity: DataFrame, earlier_run: Run, later_run: Run
) -> DataFrame:
    """Pivot inputs into ``old_*`` and ``new_*`` columns for customers active in both runs."""
    pivot_exprs = [
        F.expr(f"max(IF(as_of = DATE '{run.as_of}', {name}, NULL)) AS {prefix}_{name}")
        for prefix, run in (("old", earlier_run), ("new", later_run))
        for columns in _BEHAVIOURS.values()
        for name in columns
    ]
    paired_inputs = (
        prepare_historical_inputs(
            build_historical_features(activity, [earlier_run, later_run])
        )
        .groupBy(CUSTOMER_KEY)
        .agg(*pivot_exprs)
    )
    return paired_inputs.dropna(
        subset=[
            f"old_{RECENT_SCORE_WINDOW.shipments}",
            f"new_{RECENT_SCORE_WINDOW.shipments}",
        ]
    )


def _expand_coalitions(paired_inputs: DataFrame) -> DataFrame:
    """Explode each customer's inputs by ``coalition``, a bitmask of behaviours using new values."""
    input_exprs = ["DOUBLE(NULL) AS last_30_days_value", "DOUBLE(NULL) AS rps"]
    for bit_index, columns in enumerate(_BEHAVIOURS.values()):
        for name in columns:
            value_sql = (
                f"IF(getbit(coalition, {bit_index}) = 1, new_{name}, old_{name})"
            )
            # If a window is empty in one run, use the other run's inputs, except the shipment count.
            if name != PRIOR_SCORE_WINDOW.shipments:
                value_sql = f"coalesce({value_sql}, old_{name}, new_{name})"
            input_exprs.append(f"{value_sql} AS {name}")
    coalitions = paired_inputs.selectExpr(
        "*", f"explode(sequence(0, {_FULL_COALITION})) AS coalition"
    )
    return coalitions.selectExpr(CUSTOMER_KEY, "coalition", *input_exprs)


def explain_changes(
    activity: DataFrame,
    earlier_run: Run,
    later_run: Run,
    scorecard: Scorecard = DEFAULT_SCORECARD,
) -> DataFrame:
    """Attribute the rating change to five behaviours for each customer rated in both runs.

    The scorecard is multiplicative, so the effects of the behaviours interact. Each customer is
    therefore rated under all 32 combinations of old and new behaviours to compute Shapley values.
    Contributions sum to the rating change, and a behaviour that stays in the same scoring bands
    contributes 0. A prior window becoming empty or non-empty is attributed to volume.
    """
    if earlier_run.as_of >= later_run.as_of:
        raise ValueError("the earlier run must be of an earlier date")
    old_rating, new_rating = (
        f"max(IF(coalition = {c}, customer_rating, NULL))" for c in (0, _FULL_COALITION)
    )
    contributions = [
        F.expr(
            f"round(sum(customer_rating * {_shapley_weight_sql(bit_index)}), 10) AS {name}_contribution"
        )
        for bit_index, name in enumerate(_BEHAVIOURS)
    ]
    return (
        apply_scorecard(
            _expand_coalitions(
                _join_old_and_new_inputs(activity, earlier_run, later_run)
            ),
            scorecard,
        )
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.lit(earlier_run.as_of).alias("earlier_date"),
            F.lit(later_run.as_of).alias("later_date"),
            F.expr(f"{old_rating} AS earlier_rating"),
            F.expr(f"{new_rating} AS later_rating"),
            F.expr(f"{new_rating} - {old_rating} AS rating_change"),
            *contributions,
        )
    )
