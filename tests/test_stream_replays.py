"""The ready-made stream queries under small batches, stops and repeated calls."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from buyerscore.queries import catalog
from buyerscore.sources.stored_table import StoredTable
from tests.support import assert_matches_sql, session_settings, get_query_sql

STREAM_QUERIES = {
    name: query for name, query in catalog().items() if name.startswith("stream_")
}
INPUT_TABLES = "shipments shipment_feed rating_snapshots staged_ratings rating_history benefit_requests"
COMMITS_DIR = "checkpoint/commits"


def versions(root):
    return sorted(Path(root).glob("*/_versions/*.json"))


def stop_resume_and_repeat(spark, query, data_dir, split_dir):
    root = f"{split_dir}/{query.__name__}"

    def call():
        return query(
            spark, split_dir, output=root, max_batch_bytes=1, state_partitions=2
        )

    with pytest.raises(StreamingQueryException, match="stopped in the second batch"):
        call()
    assert_matches_sql(call(), get_query_sql(query), data_dir)
    batches, deliveries = (
        Path(root, name).glob("[0-9]*") for name in (COMMITS_DIR, "landing")
    )
    assert len(list(batches)) > len(list(deliveries))
    finished = versions(root)
    assert_matches_sql(call(), get_query_sql(query), data_dir)
    assert versions(root) == finished


@pytest.fixture(scope="module")
def drills(spark, data_root, tmp_path_factory):
    """Each query's finished drill and its folder. Every delivery has several files."""
    folder = tmp_path_factory.mktemp("replays")
    stopped = set()
    put = StoredTable.put
    data_dir = f"{data_root}/sf0.001"
    for name in INPUT_TABLES.split():
        table = spark.read.parquet(f"{data_dir}/{name}.parquet")
        table.repartition(2).write.parquet(f"{folder}/{name}.parquet")

    def stopping_once(table, rows, name):
        stored = put(table, rows, name)
        job = Path(table.folder.path).parent
        if name.endswith("0001") and job not in stopped:
            stopped.add(job)
            raise OSError("stopped in the second batch")
        return stored

    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    with (
        session_settings(spark, settings),
        patch.object(StoredTable, "put", stopping_once),
        ThreadPoolExecutor(4) as pool,
    ):
        return folder, {
            name: pool.submit(
                stop_resume_and_repeat, spark, query, data_dir, str(folder)
            )
            for name, query in STREAM_QUERIES.items()
        }


@pytest.mark.parametrize("name", STREAM_QUERIES)
def test_one_file_per_batch_with_a_stop_gives_the_undisturbed_result(drills, name):
    drills[1][name].result()


def test_replayed_ratings_come_in_order_so_that_no_alert_is_revised(spark, drills):
    root = f"{drills[0]}/stream_large_move_alerts"
    alerts = STREAM_QUERIES["stream_large_move_alerts"](
        spark, str(drills[0]), output=root
    )
    assert StoredTable(spark, f"{root}/alerts").read().count() == alerts.count() > 0
