"""Data quality checks for defects that distort ratings without failing a job."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerscore.functions.scoring import rating_bin, rating_category
from buyerscore.operators.scoring import replace_nan_with_null
from buyerscore.operators.shipments import EXCLUDED_STATUS
from buyerscore.run import Run
from buyerscore.schemas import DOUBLE, FEATURES, CUSTOMER_KEY
from buyerscore.scorecard import DEFAULT_SCORECARD, Scorecard

_LOAD_QUALITY_CHECKS = {
    "no_phone": "coalesce(trim(customer_phone), '') = ''",
    "no_time": "assigned_date_time IS NULL",
    "excluded_status": f"(shipment_status_id <> {EXCLUDED_STATUS}) IS NOT TRUE",
    "bad_total": "(nanvl(shipment_total, NULL) > 0) IS NOT TRUE",
    "bad_flag": "(is_return IN (0, 1) AND cod IN (0, 1)) IS NOT TRUE",
    "future_rows": "CAST(assigned_date_time AS DATE) > CAST(loaded_at AS DATE)",
    "late_rows": "loaded_at > assigned_date_time + INTERVAL 24 HOURS",
}

_REQUIRED_RECENT_COLUMNS = (
    "last_assigned_date",
    "last_30_days_shipment",
    "last_30_days_company_count",
    "last_30_days_is_return_shipment",
    "last_30_days_prepaid_orders",
    "last_30_days_recency",
)
_REQUIRED_PRIOR_COLUMNS = (
    "last_5months_shipment",
    "last_5months_last_assigned_date",
    "last_5months_recency",
)


def _failed_check_names(checks: Mapping[str, str]) -> Column:
    """Return an array of the check names whose failure condition is true for the row."""
    failures_sql = ", ".join(
        f"IF({condition}, '{name}', '')" for name, condition in checks.items()
    )
    return F.expr(f"array_remove(array({failures_sql}), '')")


def explode_defects(df: DataFrame) -> DataFrame:
    """Explode ``defects`` into one row per phone and defect."""
    return df.select(CUSTOMER_KEY, F.explode("defects").alias("defect"))


def profile_loads(shipments: DataFrame) -> DataFrame:
    """Count total rows, duplicate rows and rows failing each check per ``load_date``.

    Rows with the same ``awb_id`` and ``loaded_at`` are identical, so those columns serve as the
    deduplication key.
    """
    per_waybill = shipments.groupBy("awb_id", "loaded_at").agg(
        F.expr("count(*) AS copies"),
        *(
            F.expr(f"bool_or({condition}) AS {name}")
            for name, condition in _LOAD_QUALITY_CHECKS.items()
        ),
    )
    return per_waybill.groupBy(F.col("loaded_at").cast("date").alias("load_date")).agg(
        F.expr("sum(copies) AS total_rows"),
        F.expr("sum(copies - 1) AS repeated_rows"),
        *(
            F.expr(f"sum(IF({name}, copies, 0)) AS {name}")
            for name in _LOAD_QUALITY_CHECKS
        ),
    )


def flag_feature_defects(features: DataFrame, run: Run) -> DataFrame:
    """Add ``defects``, listing why scoring would drop a row or rate it from invalid inputs."""
    invalid_count_conditions = [
        f"{window}_shipment < 1 OR {window}_{measure} NOT BETWEEN 0 AND {window}_shipment"
        for window in ("last_30_days", "last_5months")
        for measure in ("is_return_shipment", "prepaid_orders")
    ]
    prior_null_count = " + ".join(
        f"INT({name} IS NULL)" for name in _REQUIRED_PRIOR_COLUMNS
    )
    checks = {
        "no_phone": f"{CUSTOMER_KEY} IS NULL",
        "not_a_number": " OR ".join(
            f"isnan({f.name})" for f in FEATURES if f.dataType == DOUBLE
        ),
        "missing_recent": " OR ".join(
            f"{name} IS NULL" for name in _REQUIRED_RECENT_COLUMNS
        ),
        "bad_count": " OR ".join(invalid_count_conditions),
        "partial_prior": f"{prior_null_count} NOT IN (0, {len(_REQUIRED_PRIOR_COLUMNS)})",
        "no_first_date": "first_shipment_date IS NULL",
        "future_date": f"last_assigned_date > DATE '{run.as_of}'",
    }
    return features.withColumn("defects", _failed_check_names(checks))


def audit_history(
    history: DataFrame, snapshots: DataFrame, card: Scorecard = DEFAULT_SCORECARD
) -> DataFrame:
    """Find missing, inconsistent or stale stored ratings, returning one row per phone and defect."""
    consistency_checks = {
        "no_rating": "customer_rating IS NULL",
        "out_of_range": f"customer_rating NOT BETWEEN 0 AND {card.scale}",
        "wrong_category": "rating_category IS DISTINCT FROM expected_category",
        "wrong_bin": "bins_rating IS DISTINCT FROM expected_bin",
        "wrong_limit": (
            f"(benefit_limit IS NULL) = coalesce(customer_rating >= {card.good_from}, false)"
        ),
        "no_stamp": "updated_at IS NULL",
    }
    checked_history = (
        replace_nan_with_null(history)
        .withColumn("expected_category", rating_category("customer_rating", card))
        .withColumn("expected_bin", rating_bin("customer_rating"))
        .select(
            CUSTOMER_KEY,
            "updated_at",
            _failed_check_names(consistency_checks).alias("own_defects"),
        )
    )
    latest_snapshots = snapshots.groupBy(CUSTOMER_KEY).agg(
        F.max("updated_at").alias("latest_snapshot")
    )
    reconciliation_defects = _failed_check_names(
        {"stale": "latest_snapshot > updated_at", "lost": "own_defects IS NULL"}
    )
    defects = F.concat(F.coalesce("own_defects", F.array()), reconciliation_defects)
    return explode_defects(
        checked_history.join(latest_snapshots, CUSTOMER_KEY, "full").withColumn(
            "defects", defects
        )
    )
