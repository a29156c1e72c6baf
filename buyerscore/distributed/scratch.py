"""Intermediate tables on shared storage that survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from buyerscore.sources.files import Folder


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a local temporary directory that lasts until the process exits."""
    return tempfile.TemporaryDirectory(prefix="buyerscore-", ignore_cleanup_errors=True)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return _get_local_temp_dir().name
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/buyerscore/{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch folder for large intermediate tables and delete it on exit."""
    parent = Folder(spark, f"{get_scratch_dir(spark)}/buyerscore")
    name = parent.new_name("temporary-")
    try:
        yield parent / name
    finally:
        parent.remove_if_own(name)


def materialize(df: DataFrame, within: str | None = None) -> DataFrame:
    """Write a DataFrame and read it back to truncate its lineage and give the planner its size."""
    path = (
        f"{within}/{uuid.uuid4().hex}" if within else new_scratch_path(df.sparkSession)
    )
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_observe(
    df: DataFrame, aggregate: Column, within: str | None = None
) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and return it with an aggregate observed during the same write."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, aggregate.alias("measure")), within
    )
    return materialized, observation.get["measure"]
