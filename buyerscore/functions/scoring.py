"""Scorecard rules, each implemented as a column expression.

Ratings often fall exactly on a threshold, so floating-point error can change a category or tier.
The order of operations is therefore part of the rules, and nothing is rounded.
Inputs must use null rather than NaN.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from buyerscore.functions.numbers import double_literal_sql
from buyerscore.scorecard import (
    BAD,
    BINS,
    FINE,
    GOOD,
    DEFAULT_SCORECARD,
    BlendWeights,
    StepFunction,
    Scorecard,
)


def _case_when_sql(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    branches = " ".join(f"WHEN {condition} THEN {value}" for condition, value in cases)
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def _ladder_lookup_sql(step_function: StepFunction, column: str) -> str:
    return _case_when_sql(
        (
            (
                f"{column} {comparison} {double_literal_sql(threshold)}",
                double_literal_sql(value),
            )
            for comparison, threshold, value in step_function.steps
        ),
        double_literal_sql(step_function.otherwise),
    )


def _select_by_segment(
    shipments: str, high_sql: str, low_sql: str, card: Scorecard
) -> Column:
    return F.expr(f"IF({shipments} > {card.high_volume_above}, {high_sql}, {low_sql})")


def _select_by_tier(rating: str, values: Sequence[str], card: Scorecard) -> Column:
    conditions = [
        (
            "true"
            if tier.up_to is None
            else f"{rating} <= {double_literal_sql(tier.up_to)}"
        )
        for tier in card.tiers
    ]
    tier_sql = _case_when_sql(zip(conditions, values, strict=True))
    return F.expr(
        f"IF({rating} >= {double_literal_sql(card.good_from)}, {tier_sql}, NULL)"
    )


def volume_segment(shipments: str, card: Scorecard = DEFAULT_SCORECARD) -> Column:
    """Classify a window's shipment count as ``high`` or ``low``. Null if the count is null."""
    return _select_by_segment(
        shipments, "'high'", f"IF({shipments} IS NULL, NULL, 'low')", card
    )


def volume_factor(shipments: str, card: Scorecard = DEFAULT_SCORECARD) -> Column:
    """Score the number of shipments in a window."""
    return F.expr(_ladder_lookup_sql(card.volume, shipments))


def recency_factor(days: str, card: Scorecard = DEFAULT_SCORECARD) -> Column:
    """Score shipment recency. Null if ``days`` is null."""
    return F.expr(_ladder_lookup_sql(card.recency, days))


def prepaid_factor(share: str, card: Scorecard = DEFAULT_SCORECARD) -> Column:
    """Score the share of prepaid shipments. Null if ``share`` is null."""
    return F.expr(_ladder_lookup_sql(card.prepaid, share))


def loyalty_factor(days: str, card: Scorecard = DEFAULT_SCORECARD) -> Column:
    """Score the number of days between the first and latest shipments."""
    return F.expr(_ladder_lookup_sql(card.loyalty, days))


def lifetime_factor(
    lifetime_shipments: str, card: Scorecard = DEFAULT_SCORECARD
) -> Column:
    """Score the lifetime shipment count."""
    return F.expr(_ladder_lookup_sql(card.lifetime, lifetime_shipments))


def age_decay(
    age: str, lifetime_shipments: str, card: Scorecard = DEFAULT_SCORECARD
) -> Column:
    """Return the decay multiplier for long-tenured customers with few shipments, otherwise 1."""
    decay = _ladder_lookup_sql(card.age_decay, age)
    return F.expr(f"IF({lifetime_shipments} < {card.decay_below}, {decay}, 1D)")


def return_penalty(
    rate: str, shipments: str, card: Scorecard = DEFAULT_SCORECARD
) -> Column:
    """Compute the return rate penalty, which starts at a lower rate for high-volume customers."""
    high_sql = _ladder_lookup_sql(card.high_volume_penalty, rate)
    low_sql = _ladder_lookup_sql(card.low_volume_penalty, rate)
    return _select_by_segment(shipments, high_sql, low_sql, card)


def weighted_score(
    components: Sequence[str],
    weights: Sequence[float | str],
    card: Scorecard = DEFAULT_SCORECARD,
) -> Column:
    """Compute the scaled weighted sum, left to right. Each weight is a number or a column name."""
    weight_exprs = [
        weight if isinstance(weight, str) else double_literal_sql(weight)
        for weight in weights
    ]
    return F.expr(
        " + ".join(
            f"{component} * {weight_expr} * {double_literal_sql(card.scale)}"
            for component, weight_expr in zip(components, weight_exprs, strict=True)
        )
    )


def blend_ratings(
    recent_score: str,
    prior_score: str,
    shipments: str,
    card: Scorecard = DEFAULT_SCORECARD,
) -> Column:
    """Blend the two window scores. The prior score has more weight for high-volume customers."""

    def build_blend_sql(weights: BlendWeights) -> str:
        return f"{prior_score} * {double_literal_sql(weights.prior)} + {recent_score} * {double_literal_sql(weights.recent)}"

    return _select_by_segment(
        shipments,
        build_blend_sql(card.high_volume_blend),
        build_blend_sql(card.low_volume_blend),
        card,
    )


def adjust_for_sparse_history(
    blended_score: str,
    recent_score: str,
    prior_score: str,
    shipments: str,
    prior_shipments: str,
) -> Column:
    """Return the blended score, falling back to a single window's score when data is sparse.

    With exactly one recent shipment, use the prior score if that window has more shipments, and
    the recent score if not. Otherwise, fall back to the recent score if the prior score is null.
    """
    single_shipment_score = f"IF({prior_shipments} <> 1, {prior_score}, {recent_score})"
    return F.expr(
        f"IF({shipments} = 1, {single_shipment_score}, coalesce({blended_score}, {recent_score}))"
    )


def demote_high_returns(
    score: str, rate: str, card: Scorecard = DEFAULT_SCORECARD
) -> Column:
    """Lower a good score if nearly all recent shipments were returned, on top of the penalty."""
    is_good = f"{score} >= {double_literal_sql(card.good_from)}"
    has_high_returns = f"{rate} > {double_literal_sql(card.demote_above)}"
    return F.expr(
        f"IF({is_good} AND {has_high_returns}, {score} - {double_literal_sql(card.demotion)}, {score})"
    )


def floor_rating(score: str) -> Column:
    """Clamp negative scores to 0. Unlike ``greatest``, this preserves nulls."""
    return F.expr(f"IF({score} < 0, 0D, {score})")


def rating_category(rating: str, card: Scorecard = DEFAULT_SCORECARD) -> Column:
    """Classify a rating as ``Good``, ``Bad`` or, if it is in between or null, ``Fine``."""
    cases = [
        (f"{rating} >= {double_literal_sql(card.good_from)}", f"'{GOOD}'"),
        (f"{rating} < {double_literal_sql(card.bad_below)}", f"'{BAD}'"),
    ]
    return F.expr(_case_when_sql(cases, f"'{FINE}'"))


def benefit_tier(rating: str, card: Scorecard = DEFAULT_SCORECARD) -> Column:
    """Return the 1-based benefit tier for a good rating. Null for any other rating."""
    return _select_by_tier(
        rating, [str(index + 1) for index in range(len(card.tiers))], card
    )


def benefit_limit(
    rating: str, total_value: str, mean_value: str, card: Scorecard = DEFAULT_SCORECARD
) -> Column:
    """Compute the maximum benefit for a good rating. Null for any other rating.

    The limit is the minimum of a share of the recent total value, a share of the mean shipment
    value and the tier's cap. Nulls are ignored, so a customer with neither value gets the cap.
    """
    limits = [
        f"least({total_value} * {double_literal_sql(tier.share_of_value)},"
        f" {mean_value} * {double_literal_sql(tier.share_of_shipment)}, {double_literal_sql(tier.cap)})"
        for tier in card.tiers
    ]
    return _select_by_tier(rating, limits, card)


def rating_bin(rating: str) -> Column:
    """Return the bin label for a rating. Bins are right-closed, so 4 is in ``(3, 4]``."""
    return F.expr(
        _case_when_sql(
            (f"{rating} > {upper - 1} AND {rating} <= {upper}", f"'{label}'")
            for upper, label in BINS.items()
        )
    )
