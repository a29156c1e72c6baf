"""Test helpers for comparing results and inspecting query plans."""

from __future__ import annotations

import importlib
import importlib.util
import math
import re
import tempfile
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb

from buyerscore.sources.tables import INPUT_SCHEMAS, table_path

# Treat every table as large, so that joins use the same strategy as they would on a cluster.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with the input tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection


def get_query_sql(query):
    """Return the reference SQL for a query, or None if it has none."""
    sql_module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(sql_module_name) is None:
        return None
    return getattr(
        importlib.import_module(sql_module_name), query.__name__.upper(), None
    )


def _ordering(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6g}" for value in row if isinstance(value, float)
    ]


def _alike(left, right):
    if isinstance(left, float) and isinstance(right, int | float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that DataFrames or lists have the same rows in any order, within float tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows if isinstance(rows, list) else rows.collect()),
            key=_ordering,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_alike, actual_row, expected_row)
        ), (actual_row, expected_row)


def assert_matches_sql(result, sql, data_dir):
    """Assert that a DataFrame matches the column names, types and rows of `sql` run in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        sql_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
        expected_rows = connection.execute(sql).fetchall()
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in sql_schema
    ]
    assert result.dtypes == expected_dtypes, (result.dtypes, expected_dtypes)
    assert_same_rows(result, expected_rows)


def collect_by_key(df, *key_cols):
    """Collect rows into a dict by `key_cols` (default: the first column). Keys must be unique."""
    key_cols = key_cols or df.columns[:1]
    rows = df.collect()
    rows_by_key = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(row[k] for k in key_cols): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans(spark):
    """Yield a list that captures the physical plan of each DataFrame written in the context."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_write = dataframe_cls.write.fget

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return original_write(df)

    with patch.object(dataframe_cls, "write", property(capture_plan)):
        yield plans


def count_shuffled_rows(spark, action):
    """Run `action` and return the number of shuffle records written, from a dedicated event log."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    event_log_conf = sc.getConf()
    for setting in "spark.eventLog.compress", "spark.eventLog.rolling.enabled":
        event_log_conf.set(setting, "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir),
            event_log_conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = Path(log_dir, "events").read_text(encoding="utf-8")
    return sum(map(int, re.findall(r'"Shuffle Records Written":(\d+)', events)))
