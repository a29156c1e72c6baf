"""Tune the scorecard on observed outcomes: fit weights, calibrate ratings, learn step functions.

The input comes from ``build_ratings_with_outcomes``. Spark aggregates it into fixed-size sufficient
statistics (moments or a histogram), which are all that each fit needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscore.distributed.scratch import materialize
from buyerscore.operators.scoring import (
    COMPONENT_TERMS,
    FACTORS,
    RECENT_SCORE_WINDOW,
    apply_scorecard,
)
from buyerscore.schemas import DOUBLE, INT, LONG, STRING, build_schema
from buyerscore.scorecard import DEFAULT_SCORECARD, StepFunction, Scorecard
from buyerscore.sources.tables import create_small_dataframe

_WEIGHTS_SCHEMA = build_schema(term=STRING, coefficient=DOUBLE, examples=LONG)
_CALIBRATION_SCHEMA = build_schema(
    rating_step=INT, shipments=LONG, observed_rate=DOUBLE, fitted_rate=DOUBLE
)

_KEEP_RATE_SQL = "(later_shipments - later_returns) / later_shipments"

# Binning constraints per step function: the maximum number of bands, the minimum share of customers
# per band, and the minimum difference between adjacent bands in standard errors.
_MAX_BANDS = 4
_MIN_BAND_SHARE = 0.05
_MIN_CONTRAST = 2.0

# Monotonic constraints: the score is non-decreasing in these inputs and non-increasing in the rest.
_INCREASING_INPUTS = ("volume", "prepaid", "loyalty", "lifetime")


def fit_weights(
    outcomes: DataFrame, scorecard: Scorecard = DEFAULT_SCORECARD, l2: float = 1.0
) -> DataFrame:
    """Fit a ridge regression of the later keep rate (on the rating scale) on recent components."""
    terms = [*COMPONENT_TERMS, "return_penalty"]
    columns = [*map(RECENT_SCORE_WINDOW.column, terms), "1D", "target"]
    cross_products = ", ".join(f"sum({a} * {b})" for a in columns[:-1] for b in columns)
    num_examples, moments = (
        outcomes.filter("later_shipments > 0")
        .withColumn("target", scorecard.scale * F.expr(_KEEP_RATE_SQL))
        .selectExpr("count(*)", f"array({cross_products})")
        .first()
    )
    rows = []
    if num_examples:
        normal_equations = np.reshape(moments, (-1, len(columns)))
        penalty = np.diag([l2] * len(terms) + [0.0])
        coefficients = np.linalg.solve(
            normal_equations[:, :-1] + penalty, normal_equations[:, -1]
        )
        rows = [
            (*term, num_examples)
            for term in zip([*terms, "intercept"], coefficients, strict=True)
        ]
    return create_small_dataframe(outcomes.sparkSession, rows, _WEIGHTS_SCHEMA)


def fit_isotonic_rates(counts: Sequence[tuple[float, float]]) -> list[float]:
    """Fit non-increasing rates to ordered (events, trials) pairs by pooling adjacent violators."""
    pools: list[tuple[float, float, int]] = []
    for events, trials in counts:
        width = 1
        while pools and events * pools[-1][1] > pools[-1][0] * trials:
            pooled_events, pooled_trials, pooled_width = pools.pop()
            events, trials, width = (
                events + pooled_events,
                trials + pooled_trials,
                width + pooled_width,
            )
        pools.append((events, trials, width))
    return [events / trials for events, trials, width in pools for _ in range(width)]


def calibrate(outcomes: DataFrame) -> DataFrame:
    """Compute observed and isotonic-fitted return rates for the 51 rating bins of width 0.1."""
    bins = sorted(
        outcomes.filter("later_shipments > 0")
        .groupBy(F.expr("INT(floor(customer_rating * 10))"))
        .agg(F.sum("later_returns"), F.sum("later_shipments"))
        .collect()
    )
    fitted_rates = fit_isotonic_rates(
        [(returns, shipments) for _, returns, shipments in bins]
    )
    rows = [
        (rating_step, shipments, returns / shipments, rate)
        for (rating_step, returns, shipments), rate in zip(
            bins, fitted_rates, strict=True
        )
    ]
    return create_small_dataframe(outcomes.sparkSession, rows, _CALIBRATION_SCHEMA)


def learn_scorecard(
    outcomes: DataFrame,
    scorecard: Scorecard = DEFAULT_SCORECARD,
    bad_return_rate: float = 0.4,
) -> Scorecard:
    """Return ``scorecard`` with its six factor and two penalty step functions fitted to outcomes.

    Each input is split where the keep rate (the share of later shipments not returned) changes most.
    A band's factor is proportional to its keep odds, and its penalty is its gap to the best keep
    rate, in rating points. Step functions are monotonic, so better behaviour never lowers a score.
    Customers are weighted equally, so a shared phone number cannot dominate.

    Each factor is scaled to have the same mean as in ``scorecard``, or a lower one if its best band
    would exceed 1. This redistributes points between customers without inflating them: an
    uninformative input gives everyone the previous mean.

    The ``Good`` and tier thresholds are then set so that no more customers qualify than before, so
    the new scorecard grants no additional limits. ``Bad`` covers ratings whose later return rate
    exceeds ``bad_return_rate``, which defaults to the default scorecard's first penalty threshold.
    """
    outcomes = materialize(outcomes)
    is_high_volume = f"{RECENT_SCORE_WINDOW.shipments} > {scorecard.high_volume_above}"
    factor_inputs = {
        "volume": RECENT_SCORE_WINDOW.shipments,
        "recency": RECENT_SCORE_WINDOW.recency,
        "prepaid": RECENT_SCORE_WINDOW.prepaid_share,
        "loyalty": RECENT_SCORE_WINDOW.loyalty,
        "lifetime": RECENT_SCORE_WINDOW.lifetime_shipments,
        "age_decay": f"IF({RECENT_SCORE_WINDOW.lifetime_shipments} < {scorecard.decay_below}, {RECENT_SCORE_WINDOW.age}, NULL)",
    }
    penalty_inputs = {
        "high_volume_penalty": f"IF({is_high_volume}, {RECENT_SCORE_WINDOW.return_rate}, NULL)",
        "low_volume_penalty": f"IF({is_high_volume}, NULL, {RECENT_SCORE_WINDOW.return_rate})",
    }
    bands_by_input = {
        name: _fit_bands(histogram, more_is_better=name in _INCREASING_INPUTS)
        for name, histogram in _build_histograms(
            outcomes, factor_inputs | penalty_inputs
        ).items()
    }
    if not bands_by_input:
        return scorecard
    max_keep_rate = max(
        bands.kept.max()
        for name, bands in bands_by_input.items()
        if name in penalty_inputs
    )
    step_functions = {}
    for name, (
        bounds,
        keep_rates,
        customer_counts,
        mean_factor,
    ) in bands_by_input.items():
        odds = keep_rates / (1 - keep_rates)
        if name in factor_inputs:
            values = odds * min(
                mean_factor / np.average(odds, weights=customer_counts), 1 / odds.max()
            )
        else:
            values = scorecard.scale * (max_keep_rate - keep_rates)
        lowest_band, *higher_bands = zip(
            bounds.tolist(), values.round(2).tolist(), strict=True
        )
        step_functions[name] = StepFunction(
            tuple((">=", *band) for band in reversed(higher_bands)), lowest_band[1]
        )
    return _fit_thresholds(
        outcomes, replace(scorecard, **step_functions), bad_return_rate
    )


def _fit_thresholds(
    outcomes: DataFrame, scorecard: Scorecard, bad_return_rate: float
) -> Scorecard:
    """Return ``scorecard`` with its category and tier thresholds recalibrated to its own ratings."""
    old_thresholds = [
        scorecard.good_from,
        *(tier.up_to for tier in scorecard.tiers[:-1]),
    ]
    qualifying_counts = F.array(
        *(F.count_if(F.col("old_rating") >= threshold) for threshold in old_thresholds)
    )
    bins = sorted(
        apply_scorecard(
            outcomes.withColumnRenamed("customer_rating", "old_rating"), scorecard
        )
        .dropna(subset=["customer_rating"])
        .groupBy(F.floor(F.col("customer_rating") * 100).alias("hundredths"))
        .agg(
            F.count("*").alias("customers"),
            qualifying_counts.alias("passed"),
            F.expr(f"sum(1 - {_KEEP_RATE_SQL}) AS returned"),
            F.count("later_shipments").alias("observed"),
        )
        .collect()
    )
    edges = np.array([*(row.hundredths for row in bins), bins[-1].hundredths + 1]) / 100
    reverse_cumulative_counts = np.cumsum([row.customers for row in reversed(bins)])
    num_top_bins = np.searchsorted(
        reverse_cumulative_counts, np.sum([row.passed for row in bins], 0), "right"
    )
    good_from, *upper_bounds = edges[-1 - num_top_bins].tolist()
    tiers = (
        tier._replace(up_to=bound)
        for tier, bound in zip(scorecard.tiers, [*upper_bounds, None], strict=True)
    )

    observed_bins = [row for row in bins if row.observed]
    rates = fit_isotonic_rates([(row.returned, row.observed) for row in observed_bins])
    bad_bins = [
        row.hundredths
        for row in observed_bins[: sum(rate > bad_return_rate for rate in rates)]
    ]
    bad_below = min((max(bad_bins, default=-1) + 1) / 100, good_from)
    return replace(
        scorecard, bad_below=bad_below, good_from=good_from, tiers=tuple(tiers)
    )


def _build_histograms(
    outcomes: DataFrame, input_exprs: dict[str, str]
) -> dict[str, np.ndarray]:
    """Build a histogram for each input, with bins in ascending order.

    Each bin is (minimum value, customer count, keep rate sum, squared keep rate sum, factor sum).
    Bins are log-spaced and 5% wide, so even the full range of a long needs fewer than 900.
    """
    factor_cols = {
        factor.removesuffix("_factor"): RECENT_SCORE_WINDOW.column(factor)
        for factor in FACTORS
    }
    stack_args = ", ".join(
        f"'{name}', DOUBLE({sql}), DOUBLE({factor_cols.get(name, 0)})"
        for name, sql in input_exprs.items()
    )
    histograms = (
        outcomes.withColumn("kept", F.expr(_KEEP_RATE_SQL))
        .selectExpr(
            f"stack({len(input_exprs)}, {stack_args}) AS (ladder, value, credit)",
            "kept",
        )
        .filter("value >= 0 AND kept IS NOT NULL")
        .groupBy("ladder", F.expr("floor(20 * log1p(value))"))
        .agg(
            F.expr(
                "array(min(value), count(*), sum(kept), sum(kept * kept), sum(credit)) cell"
            )
        )
        .groupBy("ladder")
        .agg(F.sort_array(F.collect_list("cell")))
    )
    return {name: np.array(histogram) for name, histogram in histograms.collect()}


class _Bands(NamedTuple):
    """Per-band lower bounds, smoothed keep rates and customer counts, plus the old factor mean."""

    bounds: np.ndarray
    kept: np.ndarray
    customers: np.ndarray
    mean_credit: float


def _fit_bands(histogram: np.ndarray, more_is_better: bool) -> _Bands:
    """Greedily split the histogram into monotonic bands that explain the most keep rate variance."""
    min_values, customer_counts, rate_sums, squared_rate_sums, factor_sums = histogram.T
    total_count = customer_counts.sum()
    variance = max(
        squared_rate_sums.sum() / total_count - (rate_sums.sum() / total_count) ** 2,
        1e-9,
    )
    best_first = slice(None, None, -1 if more_is_better else 1)
    bins = list(zip(rate_sums, customer_counts, strict=True))
    rate_sums = customer_counts * fit_isotonic_rates(bins[best_first])[best_first]

    def compute_split_gain(start: int, split: int, stop: int) -> float:
        left_count = customer_counts[start:split].sum()
        right_count = customer_counts[split:stop].sum()
        if min(left_count, right_count) < _MIN_BAND_SHARE * total_count:
            return 0.0
        mean_diff = (
            rate_sums[start:split].sum() / left_count
            - rate_sums[split:stop].sum() / right_count
        )
        return mean_diff**2 * left_count * right_count / (left_count + right_count)

    band_starts = [0]
    while len(band_starts) < _MAX_BANDS:
        bands = pairwise([*band_starts, len(histogram)])
        candidates = [
            (compute_split_gain(a, split, b), split)
            for a, b in bands
            for split in range(a + 1, b)
        ]
        best_gain, best_split = max(candidates, default=(0.0, 0))
        if best_gain <= _MIN_CONTRAST**2 * variance:
            break
        band_starts = sorted([*band_starts, best_split])
    band_counts = np.add.reduceat(customer_counts, band_starts)
    keep_rates = (np.add.reduceat(rate_sums, band_starts) + 1) / (band_counts + 2)
    return _Bands(
        min_values[band_starts],
        keep_rates,
        band_counts,
        factor_sums.sum() / total_count,
    )
