"""Tests for skew-resistant primitives: correctness against brute force, and partition balance."""

import random
from collections import Counter
from pathlib import Path
from statistics import median
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from buyerscore.distributed.as_of import as_of_join
from buyerscore.distributed.components import connected_components
from buyerscore.distributed.concurrency import run_concurrently
from buyerscore.distributed.median import exact_median
from buyerscore.distributed.prefilter import bloom_filter, prefilter
from buyerscore.distributed.scratch import (
    materialize,
    get_scratch_dir,
    temporary_folder,
)
from buyerscore.distributed.skew import HotKeys, lookup_join
from buyerscore.schemas import DOUBLE, LONG, build_schema
from buyerscore.sources.tables import create_small_dataframe
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_physical_plan,
    session_settings,
)

_COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the keys are 0 and another third are null."""
    return spark.range(30_000, numPartitions=16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS found")


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, how):
    assert HotKeys(facts, "key").values == [0]
    salted = lookup_join(facts, lookup, "key", how)
    assert Counter(salted.collect()) == Counter(
        facts.join(lookup, "key", how).collect()
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_hot_key_is_distributed_across_partitions(spark, facts, lookup):
    versions = facts.withColumn("since", F.lit(0))
    events = facts.withColumn("at", F.lit(1))
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "64", _COALESCE_PARTITIONS_KEY: "false"}
    ):
        as_of_df = as_of_join(events, versions, "key", ["at"], ["since"])
        for joined in (lookup_join(facts, lookup, "key"), as_of_df):
            partition_rows = joined.select("*", F.spark_partition_id()).collect()
            assert max(Counter(partition_rows).values()) <= 10_000 / 4
        assert as_of_df.filter("key IS NOT NULL AND since IS NULL").isEmpty()


@pytest.mark.usefixtures("no_broadcasts")
def test_hot_key_from_single_input_partition_is_distributed(spark, lookup):
    facts = spark.range(10_000, numPartitions=1).selectExpr("id DIV 10000 AS key", "id")
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "64", _COALESCE_PARTITIONS_KEY: "false"}
    ):
        partition_rows = (
            lookup_join(facts, lookup, "key")
            .select("found", F.spark_partition_id())
            .collect()
        )
    assert max(Counter(partition_rows).values()) <= 10_000 / 8


@pytest.mark.usefixtures("no_broadcasts")
def test_salts_are_deterministic_across_task_retries(spark):
    attempt = spark.range(1000, numPartitions=4).selectExpr(
        "0 AS key", "id", "id / 3 AS total"
    )
    retry = attempt.sortWithinPartitions(F.desc("id")).withColumn(
        "total", F.col("total") + 1e-9
    )
    hot_keys = HotKeys(attempt, "key")
    assert_same_rows(
        hot_keys.spread(retry).drop("total"), hot_keys.spread(attempt).drop("total")
    )


def test_only_small_lookups_are_broadcast(spark, facts, lookup):
    assert "BroadcastHashJoin" in get_physical_plan(lookup_join(facts, lookup, "key"))
    large_lookup = spark.range(10**9).toDF("key")
    assert "Broadcast" not in get_physical_plan(lookup_join(facts, large_lookup, "key"))
    with pytest.raises(ValueError, match="replicated"):
        lookup_join(facts, lookup, "key", "full")


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF])
def test_prefilter_is_exact_for_small_and_large_data(spark, settings):
    df = spark.range(100)
    keys_df = spark.range(40, 61, 10)
    with session_settings(spark, settings):
        assert_same_rows(prefilter(df, keys_df), keys_df)
        assert prefilter(df, keys_df.filter("id < 0")).isEmpty()


def test_bloom_filter_keeps_all_matches_with_few_false_positives_and_no_shuffle(spark):
    keys_df = spark.range(0, 200_000, 40)
    filtered_df = bloom_filter(spark.range(200_000), keys_df)
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert (
        keys_df.subtract(filtered_df).isEmpty()
        and filtered_df.count() < 5000 + 200_000 / 1000
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_low_frequency_key_is_split_when_it_exceeds_mean_partition_size(spark):
    events = spark.range(200_000).selectExpr(
        "IF(id % 625 = 0, 0, id) AS key", "id AS at"
    )
    versions = spark.range(1).selectExpr("id AS key", "id AS since")
    assert HotKeys(events, "key").values == []
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "1000", _COALESCE_PARTITIONS_KEY: "false"},
    ):
        joined = as_of_join(events, versions, "key", ["at"], ["since"])
        partition_rows = (
            joined.select("since", F.spark_partition_id()).filter("since = 0").collect()
        )
    assert (
        len(partition_rows) == 320
        and max(Counter(partition_rows).values()) <= 200_000 / 1000
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_as_of_join(spark):
    rng = random.Random(1)
    keys = [None, 1, 1, 1, *range(2, 30)]
    times = [None, *range(12)]
    events = [(rng.choice(keys), rng.choice(times)) for _ in range(600)]
    versions = [(rng.choice(keys), rng.choice(times)) for _ in range(90)]

    def get_effective_version(key, event_time):
        candidates = [
            s
            for k, s in versions
            if k == key and None not in (key, event_time, s) and s <= event_time
        ]
        return max(candidates, default=None)

    joined = as_of_join(
        create_small_dataframe(spark, events, build_schema(key=LONG, at=LONG)),
        create_small_dataframe(spark, versions, build_schema(key=LONG, since=LONG)),
        "key",
        ["at"],
        ["since"],
    )
    assert_same_rows(
        joined, [(key, ts, get_effective_version(key, ts)) for key, ts in events]
    )


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(2)
    groups = {
        size: [rng.gauss(0, 1) for _ in range(size)]
        for size in [*range(1, 45), 999, 5000]
    }
    groups[0] = [1.0] * 500 + [2.0] * 500
    rows = [(group, value) for group, values in groups.items() for value in values]
    values = create_small_dataframe(
        spark, rng.sample(rows, len(rows)), build_schema(part=LONG, value=DOUBLE)
    )
    actual = dict(exact_median(values, "part", "value", accuracy).collect())
    assert actual == {group: median(values) for group, values in groups.items()}


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 1200), 200)
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [(2500, leaf) for leaf in range(2000, 2300)]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] * 2
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    actual = connected_components(
        create_small_dataframe(spark, edges, build_schema(a=LONG, b=LONG))
    )
    assert_same_rows(
        actual, [(n, min(nodes)) for n, nodes in components.items() if n != min(nodes)]
    )


def test_materialize_writes_to_scratch_dir(spark):
    assert all(
        get_scratch_dir(spark) in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_folder_cleanup_preserves_other_data(spark):
    with temporary_folder(spark) as folder:
        result = materialize(materialize(spark.range(3), folder))
        assert Path(folder).is_dir()
    assert not Path(folder).exists() and result.count() == 3


def test_scratch_dir_falls_back_to_temp_dir_only_in_local_mode():
    def make_fake_session(master, conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_scratch_dir(make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:/x/"}))
        == "hdfs:/x"
    )
    assert get_scratch_dir(make_fake_session("local[2]", {}))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(make_fake_session("yarn", {}))


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, lambda: 1, spark.range(2).count) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
