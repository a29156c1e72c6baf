"""Tests for streaming jobs under failures, late-arriving data and corrections."""

import pytest
from pyspark.errors import StreamingQueryException

from buyerscore import build_features, rate_customers
from buyerscore.schemas import LONG, build_schema
from buyerscore.sources.tables import create_small_dataframe
from buyerscore.streaming.intake import BenefitDecisions, FeedIntake
from buyerscore.streaming.ratings import LargeMoveAlerts, LiveHistory, with_source_rank
from buyerscore.streaming.shipments import ActivitySpells, DailyActivity, LiveRatings
from buyerscore.streaming.tables import AppendOnlyTable, UpsertTable
from tests.builders import (
    RUN,
    days_ago,
    history,
    lines,
    make_benefit_requests,
    shipment,
    shipments,
    stored_rating,
)
from tests.support import assert_same_rows, session_settings, count_shuffled_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Append input rows, fail the job between the batch write and checkpoint commit, then restart it."""

    def run_with_restart(job_type, input_df, *job_args):
        landing_path = str(tmp_path / "landing")
        job_root = str(tmp_path / "job")
        input_df.write.mode("append").parquet(landing_path)

        class FailingJob(job_type):
            def store_batch(self, batch_df, batch_id):
                super().store_batch(batch_df, batch_id)
                raise OSError("stopped before the checkpoint")

        with pytest.raises(
            StreamingQueryException, match="stopped before the checkpoint"
        ):
            FailingJob(spark, job_root, *job_args).start(
                landing_path
            ).awaitTermination()
        job = job_type(spark, job_root, *job_args)
        job.start(landing_path).awaitTermination()
        return job.result()

    return run_with_restart


def test_live_ratings_match_batch_ratings_on_cumulative_input(spark, deliver):
    first_batch = [
        shipment("wakes up", 100, company_id=2),
        shipment("a", 3),
        shipment("a", -400),
    ]
    second_batch = [
        shipment("wakes up", 1),
        shipment("a", 3),
        shipment("a", 30, company_id=5),
    ]
    for rows, cumulative_rows in (
        (first_batch, first_batch),
        (second_batch, first_batch + second_batch),
    ):
        expected_df = rate_customers(
            build_features(shipments(spark, cumulative_rows), RUN), RUN
        )
        assert_same_rows(deliver(LiveRatings, shipments(spark, rows), RUN), expected_df)


def test_late_shipment_merges_two_activity_periods(spark, deliver):
    separate_df = deliver(
        ActivitySpells, shipments(spark, [shipment("a", 62), shipment("a", 0)])
    )
    assert separate_df.count() == 2
    merged_df = deliver(ActivitySpells, shipments(spark, [shipment("a", 31)]))
    assert merged_df.collect() == [
        ("a", days_ago(62).date(), RUN.as_of, days_ago(-30).date(), 3)
    ]


def test_correction_retracts_previous_version_from_totals(spark, deliver):
    def make_version(awb_id, loaded_days_ago, phone, **overrides):
        return shipment(
            phone, 9, awb_id=awb_id, loaded_at=days_ago(loaded_days_ago), **overrides
        )

    first_batch = [
        make_version(1, 8, "a", shipment_total=1e300),
        make_version(2, 8, "a", shipment_total=0.1),
        make_version(3, 8, "cancels"),
        make_version(4, 5, "b", is_return=1),
    ]
    second_batch = [
        make_version(1, 7, "b", shipment_total=None),
        make_version(2, 8, "a", shipment_total=0.1),
        make_version(3, 7, "cancels", shipment_status_id=8),
        make_version(4, 6, "outdated"),
    ]
    deliver(DailyActivity, shipments(spark, first_batch * 2))
    activity_date = days_ago(9).date()
    totals_df = deliver(DailyActivity, shipments(spark, second_batch))
    assert sorted(totals_df.collect()) == [
        ("a", activity_date, 1, 0, 1, 0.1),
        ("b", activity_date, 2, 1, 2, 100.0),
    ]


def test_older_rating_does_not_overwrite_newer_rating(spark, deliver):
    staged = [
        stored_rating(phone, 1.0, days_ago(2)) for phone in ("older", "tied", "newer")
    ]
    ages = {"older": 3, "tied": 2, "newer": 1}
    snapshots = [
        stored_rating(phone, 2.0, days_ago(age)) for phone, age in ages.items()
    ]
    deliver(
        LiveHistory,
        with_source_rank(history(spark, [*staged, stored_rating("unstamped", 1.0)]), 1),
    )
    latest_df = deliver(LiveHistory, with_source_rank(history(spark, snapshots), 0))
    actual = dict(latest_df.select("customer_phone", "customer_rating").collect())
    assert actual == {"older": 1.0, "tied": 1.0, "newer": 2.0}


def test_alerts_span_batches_and_gaps_without_duplicates(spark, deliver):
    first_batch = [
        stored_rating("a", r, days_ago(d)) for r, d in ((1.0, 9), (4.0, 8), (None, 7))
    ]
    second_batch = [stored_rating("a", r, days_ago(d)) for r, d in ((0.5, 3), (3.4, 2))]
    deliver(LargeMoveAlerts, history(spark, first_batch * 2))
    rise_alert = ("a", days_ago(8), days_ago(9), 1.0, 4.0, -3.0)
    drop_alert = ("a", days_ago(3), days_ago(8), 4.0, 0.5, 3.5)
    assert_same_rows(
        deliver(LargeMoveAlerts, history(spark, first_batch + second_batch)),
        [rise_alert, drop_alert],
    )


def test_request_is_decided_once_using_limit_at_first_arrival(spark, deliver):
    def make_history_loader(benefit_limit):
        return lambda: history(
            spark, [stored_rating("a", 4.0, benefit_limit=benefit_limit)]
        )

    first_request = (1, "a", days_ago(9), 50.0)
    second_request = (2, "a", days_ago(400), 50.0)
    deliver(
        BenefitDecisions,
        make_benefit_requests(spark, [first_request, first_request]),
        make_history_loader(50.0),
    )
    decisions_df = deliver(
        BenefitDecisions,
        make_benefit_requests(spark, [first_request, second_request]),
        make_history_loader(49.0),
    )
    assert_same_rows(
        decisions_df, [(1, "a", 50.0, "approved"), (2, "a", 49.0, "over_limit")]
    )


def test_feed_ingestion_counts_every_line_per_file(spark, deliver):
    # The malformed lines are synthetic test data.
    deliver(
        FeedIntake, lines(spark, ["awb_id|x", "1|||||||", "1|||||||", None], "monday")
    )
    line_counts_df = deliver(
        FeedIntake, lines(spark, ["|||||||", "x|||||||"], "tuesday")
    )
    assert_same_rows(
        line_counts_df, [("monday", 1, 2, 1, 0, 0), ("tuesday", 0, 0, 0, 1, 1)]
    )


def test_late_rating_inserts_updates_and_retracts_alerts(spark, deliver):
    ratings = {
        "adds": (1.0, 4.5, 2.0),
        "amends": (1.0, 0.5, 4.0),
        "withdraws": (1.0, 2.5, 4.0),
    }

    def make_history(*day_offsets):
        rows = [
            stored_rating(p, r[n], days_ago(9 - n))
            for p, r in ratings.items()
            for n in day_offsets
        ]
        return history(spark, rows)

    assert deliver(LargeMoveAlerts, make_history(0, 2)).count() == 2
    inserted_alert = ("adds", days_ago(8), days_ago(9), 1.0, 4.5, -3.5)
    updated_alert = ("amends", days_ago(7), days_ago(8), 0.5, 4.0, -3.5)
    assert_same_rows(
        deliver(LargeMoveAlerts, make_history(1)), [inserted_alert, updated_alert]
    )


def test_extreme_values_are_summed_and_retracted_without_precision_loss(spark, deliver):
    values = [
        float("inf"),
        -float("inf"),
        1.7e308,
        5e-324,
        0.0,
        -1234.56,
        99999999.99999999,
    ]
    first_batch = [
        shipment(phone, 9, awb_id=10 * n + phone_index, shipment_total=value)
        for n, value in enumerate(values)
        for phone_index, phone in enumerate([str(n), "all"])
    ]
    deliver(DailyActivity, shipments(spark, first_batch))
    corrections = [
        row | {"loaded_at": days_ago(1), "shipment_total": 0.25}
        for row in first_batch[1::2]
    ]
    totals_df = deliver(DailyActivity, shipments(spark, corrections))
    expected = [("all", 1.75), *((str(n), value) for n, value in enumerate(values))]
    assert_same_rows(totals_df.select("customer_phone", "total_value"), expected)


def test_state_partitions_are_configured_in_isolated_session(spark, tmp_path):
    shipments_df = shipments(spark, [shipment("a", 1)])
    observed_settings = []

    class ConfigRecordingJob(ActivitySpells):
        def transform(self, stream_df):
            observed_settings.append(spark.conf.get("spark.sql.shuffle.partitions"))
            observed_settings.append(
                stream_df.sparkSession.conf.get("spark.sql.session.timeZone")
            )
            return super().transform(stream_df)

    settings = {
        "spark.sql.shuffle.partitions": "500",
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    with session_settings(spark, settings):
        job = ConfigRecordingJob(spark, str(tmp_path))
        assert (
            job.replay(shipments_df, shipments_df.awb_id, state_partitions=3).count()
            == 1
        )
    assert observed_settings == list(settings.values())
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 3


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("job_type", [DailyActivity, LargeMoveAlerts, BenefitDecisions])
def test_batch_shuffle_size_does_not_scale_with_stored_rows(spark, tmp_path, job_type):
    def make_batch(ids, age_days):
        if job_type is DailyActivity:
            return shipments(spark, [shipment(str(n), age_days, awb_id=n) for n in ids])
        if job_type is BenefitDecisions:
            return make_benefit_requests(
                spark,
                [(2 * n + age_days, str(n), days_ago(age_days), 1.0) for n in ids],
            )
        return history(
            spark,
            [stored_rating(str(n), 3.0 * age_days, days_ago(age_days)) for n in ids],
        )

    def measure_incremental_shuffle(stored_count):
        limits_df = history(
            spark, [stored_rating(str(n), 4.0) for n in range(stored_count)]
        )
        job_args = [lambda: limits_df] * (job_type is BenefitDecisions)
        job = job_type(spark, f"{tmp_path}/{stored_count}", *job_args)
        for batch_df in make_batch(range(stored_count), 1), make_batch(
            range(0, stored_count, stored_count // 100), 0
        ):
            batch_df.write.mode("append").parquet(landing_path := f"{job.root}/landing")
            shuffled_rows = count_shuffled_rows(
                spark, lambda: job.start(landing_path).awaitTermination()
            )
        return shuffled_rows

    assert measure_incremental_shuffle(20_000) < 1.2 * measure_incremental_shuffle(2000)


def test_skewed_phone_seller_key_is_preaggregated_before_shuffle(spark, tmp_path):
    shipments(spark, [shipment("shared", 30)] * 20_000).write.parquet(
        landing_path := f"{tmp_path}/in"
    )
    job = LiveRatings(spark, f"{tmp_path}/job", RUN)
    assert (
        0
        < count_shuffled_rows(spark, lambda: job.start(landing_path).awaitTermination())
        < 100
    )
    assert job.result().first().last_30_days_shipment == 20_000


def test_upsert_table_compacts_batches_and_is_idempotent(spark, tmp_path):
    schema = build_schema(key=LONG, value=LONG)
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], max_parts=2)
    for batch_id in (0, 1, 2, 2, 3, 3):
        batch_df = create_small_dataframe(
            spark, [(0, batch_id), (batch_id + 1, batch_id)], schema
        )
        table.upsert(batch_df, batch_id)
        previous_values = dict(table.read_before(batch_id, batch_df).collect())
        assert previous_values.get(0) == (batch_id - 1 if batch_id else None)
    assert dict(table.read().collect()) == {0: 3, 1: 0, 2: 1, 3: 2, 4: 3}
    assert len(table.stored.latest().parts) == 2


def test_append_only_table_compacts_each_batch_once_and_is_idempotent(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), build_schema(id=LONG), max_parts=2)
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_same_rows(table.read(), spark.range(5))
    assert_same_rows(table.read_before(4), spark.range(4))
    assert len(table.stored.latest().parts) == 3
