"""Buyer scoring from shipment history, built on Apache Spark."""

from buyerscore.operators.features import build_features
from buyerscore.operators.scoring import rate_customers
from buyerscore.plans.backfill import backfill
from buyerscore.plans.daily import run_daily
from buyerscore.run import Run
from buyerscore.scorecard import Scorecard
from buyerscore.session import build_session
from buyerscore.sources.rating_store import RatingStore
from buyerscore.sources.tables import read_shipments

__all__ = [
    "RatingStore",
    "Run",
    "Scorecard",
    "backfill",
    "build_features",
    "build_session",
    "rate_customers",
    "read_shipments",
    "run_daily",
]
