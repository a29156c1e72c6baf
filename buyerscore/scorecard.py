"""Rating rule configuration. Pass a custom ``Scorecard`` to override the default rules."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from typing import NamedTuple

GOOD, FINE, BAD = "Good", "Fine", "Bad"

# Maps upper bound to label for the right-closed, unit-width bins used to report ratings.
BINS = {upper: f"({upper - 1}, {upper}]" for upper in range(6)}
BIN_LABELS = tuple(BINS.values())

_COMPARISONS = ("<", "<=", ">", ">=")


@dataclass(frozen=True)
class StepFunction:
    """Ordered (comparison, threshold, value) steps. The first matching step determines the value.

    Inputs that match no step, including nulls, fall back to ``otherwise``.
    """

    steps: tuple[tuple[str, float, float], ...]
    otherwise: float | None = None

    def __post_init__(self) -> None:
        for comparison, _, _ in self.steps:
            if comparison not in _COMPARISONS:
                raise ValueError(f"{comparison!r} is not one of {_COMPARISONS}")


class Weights(NamedTuple):
    """Weights of the four components of a window score, in summation order."""

    shipment: float = 0.25
    prepaid: float = 0.25
    loyalty: float = 0.25
    lifetime: float = 0.25


COMPONENTS = Weights._fields


class BlendWeights(NamedTuple):
    """Weights of the prior and recent window scores in the rating."""

    prior: float
    recent: float


class BenefitTier(NamedTuple):
    """A benefit tier for ratings up to ``up_to``. The top tier has no upper bound."""

    up_to: float | None
    share_of_value: float
    share_of_shipment: float
    cap: float


@dataclass(frozen=True)
class Scorecard:
    """Rating thresholds, factors, weights and tiers. Defaults match the production rules."""

    # Factor by shipment count in the window. Counts of 4 and 5 get the full factor because they
    # are the highest in the low-volume segment.
    volume: StepFunction = StepFunction(
        (
            (">=", 20, 1),
            (">=", 16, 0.9),
            (">=", 11, 0.8),
            (">=", 6, 0.7),
            (">=", 4, 1),
            (">=", 2, 0.75),
        ),
        otherwise=0,
    )
    # Factor by mean days since the latest shipping dates.
    recency: StepFunction = StepFunction(
        (("<=", 10, 1), ("<=", 20, 0.8), ("<=", 30, 0.6), (">", 30, 0.5))
    )
    # Factor by prepaid order ratio.
    prepaid: StepFunction = StepFunction(
        ((">", 0.7, 1), (">", 0.5, 0.75), ("<=", 0.5, 0.5))
    )
    # Factor by days between the customer's first shipment and their latest one in the window.
    loyalty: StepFunction = StepFunction(
        ((">=", 365, 1), (">", 180, 0.8), (">", 90, 0.6)), otherwise=0.5
    )
    # Factor by lifetime shipment count.
    lifetime: StepFunction = StepFunction(
        ((">=", 50, 1), (">=", 20, 0.8), (">=", 10, 0.7), (">", 0, 0.6)), otherwise=0
    )
    # Decay by days since first shipment, for customers with fewer than ``decay_below`` shipments.
    age_decay: StepFunction = StepFunction(
        ((">", 365, 0.4), (">", 180, 0.6), (">", 90, 0.8)), otherwise=1
    )
    decay_below: int = 50

    weights: Weights = Weights()
    scale: float = 5

    # Return-rate penalties and window blend weights for each volume segment.
    high_volume_above: int = 5
    high_volume_penalty: StepFunction = StepFunction(
        ((">=", 0.8, 1), (">", 0.4, 0.5)), otherwise=0
    )
    low_volume_penalty: StepFunction = StepFunction(
        ((">=", 0.8, 1), (">", 0.55, 0.5)), otherwise=0
    )
    high_volume_blend: BlendWeights = BlendWeights(prior=0.2, recent=0.8)
    low_volume_blend: BlendWeights = BlendWeights(prior=0.1, recent=0.9)

    # A good rating is reduced by ``demotion`` when the recent return rate exceeds ``demote_above``.
    demote_above: float = 0.8
    demotion: float = 1

    good_from: float = 4
    bad_below: float = 3

    tiers: tuple[BenefitTier, ...] = (
        BenefitTier(4.2, 0.10, 0.30, 1000),
        BenefitTier(4.4, 0.10, 0.40, 1000),
        BenefitTier(4.6, 0.10, 0.50, 1000),
        BenefitTier(4.8, 0.15, 0.60, 2000),
        BenefitTier(None, 0.15, 0.70, 2000),
    )

    def ladders(self) -> dict[str, StepFunction]:
        """Return the factor and penalty step functions, keyed by name."""
        return {
            name: rule
            for name, rule in vars(self).items()
            if isinstance(rule, StepFunction)
        }

    def to_json(self) -> str:
        """Serialize the scorecard to JSON."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, json_str: str) -> Scorecard:
        """Deserialize a scorecard written by ``to_json``. Omitted rules use their defaults."""
        rules = json.loads(json_str)
        for name, value in rules.items():
            default = getattr(cls, name, None)
            if isinstance(default, StepFunction):
                rules[name] = StepFunction(
                    tuple(map(tuple, value["steps"])), value["otherwise"]
                )
            elif isinstance(default, Weights | BlendWeights):
                rules[name] = type(default)(*value)
            elif name == "tiers":
                rules[name] = tuple(BenefitTier(*tier) for tier in value)
        return cls(**rules)


DEFAULT_SCORECARD = Scorecard()
