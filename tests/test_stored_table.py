"""Tests for atomic writes to versioned tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from buyerscore.schemas import LONG, SchemaError, build_schema
from buyerscore.sources.stored_table import StoredTable


@pytest.fixture
def stored(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), build_schema(id=LONG))


def ids(df):
    return sorted(row.id for row in df.collect())


def test_missing_table_reads_as_empty_only_if_schema_is_known(spark, stored):
    assert not stored.exists() and ids(stored.read()) == []
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, stored.folder.path).read()
    stored.create_if_absent()
    assert StoredTable(spark, stored.folder.path).read().dtypes == [("id", "bigint")]


def test_table_can_be_replaced_with_rows_derived_from_itself(spark, stored):
    stored.replace(spark.range(3), "first")
    stored.create_if_absent()
    assert ids(stored.replace(stored.read().selectExpr("id + 10 AS id"), "second")) == [
        10,
        11,
        12,
    ]
    assert ids(stored.read(stored.before("second"))) == [0, 1, 2]
    assert ids(stored.read(stored.before("first"))) == []


def test_failed_or_uncommitted_write_leaves_table_unchanged(spark, stored):
    stored.replace(spark.range(3))
    failing_df = spark.range(8, numPartitions=4).selectExpr(
        "IF(id = 7, raise_error('x'), id) AS id"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        stored.replace(failing_df)
    stored.write(spark.range(50))
    assert ids(stored.read()) == [0, 1, 2]


def test_put_overwrites_existing_partition(spark, stored):
    stored.put(spark.range(2), "a")
    stored.put(spark.range(5, 7), "b")
    assert ids(stored.put(spark.range(5, 6), "b")) == [5]
    assert ids(stored.read()) == [0, 1, 5]
    assert ids(stored.read_without("b")) == [0, 1]


def test_replace_rejects_schema_mismatch_and_invalid_label(spark, stored):
    with pytest.raises(SchemaError):
        stored.replace(spark.range(1).toDF("other"))
    with pytest.raises(ValueError, match="label"):
        stored.replace(spark.range(1), "../elsewhere")
    assert not stored.exists()


def test_unused_folders_are_listed_but_not_removed(spark, stored):
    stored.replace(spark.range(2))
    (replaced_folder,) = stored.latest().parts.values()
    partitions = stored.write_parts(spark.range(4), F.col("id") % 2)
    stored.commit(partitions, "both")
    stored.commit({"0": partitions["0"]}, "even")
    assert stored.unused_folders(keep_versions=3) == []
    unused = stored.unused_folders(keep_versions=1)
    assert set(unused) == {
        stored.folder / replaced_folder,
        stored.folder / partitions["1"],
    }
    assert all(Path(folder).is_dir() for folder in unused)
    assert ids(stored.read()) == [0, 2]
