"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes it first, so a failed write loses the table. Instead, each
write goes to a new folder and is then committed with a manifest of the table's current folders::

    <table>/data/write=<id>/part=<name>/...      standard Spark output, immutable
    <table>/_versions/00000007_<label>.json      manifest listing the folders of version 7

Readers use the latest manifest, so they never see partial output. Writes never delete data:
``unused_folders`` lists the folders that are safe to clean up. Concurrent writers to the same
table are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.types import StructType

from buyerscore.schemas import conform_to_schema
from buyerscore.sources.files import Folder

_LABEL_PATTERN = re.compile(r"[A-Za-z0-9.-]+")
_SCHEMA_PARTITION_PATH = "data/write=columns/part=none"


class TableVersion(NamedTuple):
    """The state of a table after a commit. ``parts`` maps each partition name to its folder."""

    number: int
    label: str
    schema: StructType | None
    parts: Mapping[str, str]


def _parse_version_file_name(file_name: str) -> tuple[int, str]:
    number, label = file_name.removesuffix(".json").split("_")
    return int(number), label


class StoredTable:
    """A versioned table of named partitions. Rows are conformed to ``schema`` on write, if set."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return len(self._version_files("*")) > 0

    def labels(self, pattern: str) -> list[str]:
        """Return the commit labels matching a glob pattern, oldest first."""
        return [
            _parse_version_file_name(name)[1] for name in self._version_files(pattern)
        ]

    def latest(self, label: str = "*") -> TableVersion:
        """Return the latest version matching the ``label`` glob, or the empty version 0 if none."""
        files = self._version_files(label)
        return self._load(files[-1] if files else None)

    def before(self, label: str) -> TableVersion:
        """Return the version before the first commit matching ``label``, or the latest if none."""
        files = self._version_files(label)
        if not files:
            return self.latest()
        number = _parse_version_file_name(files[0])[0] - 1
        return self._load(
            self._version_files("*", f"{number:08d}")[0] if number else None
        )

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a version (default: latest). A missing table with a declared schema reads as empty."""
        version = version or self.latest()
        if version.schema is None:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        folders = [self.folder / folder for folder in version.parts.values()]
        return self._reader().schema(version.schema).load(folders)

    def read_parts(self, partitions: Mapping[str, str]) -> DataFrame:
        """Read the given partitions, whether or not they are committed."""
        return self.read(self.latest()._replace(parts=partitions))

    def read_without(self, name: str) -> DataFrame:
        """Read all partitions except ``name``, so a retried step sees its original input."""
        partitions = self.latest().parts
        return self.read_parts(
            {key: folder for key, folder in partitions.items() if key != name}
        )

    def create_if_absent(self) -> None:
        """Create an empty table if it does not exist.

        Raises ``FileExistsError`` if the folder has data but no manifest, because committing an
        empty version would hide that data.
        """
        if self.exists():
            return
        if self.folder.names("[!_]*"):
            raise FileExistsError(
                f"{self.folder.path} holds data, but no version of a table"
            )
        self.commit({}, "create")

    def replace(self, df: DataFrame, label: str = "replace") -> DataFrame:
        """Overwrite the table with ``df`` and read it back. ``df`` may derive from this table."""
        return self.read(self.commit({label: self.write(df)}, label, df.schema))

    def put(self, df: DataFrame, name: str) -> DataFrame:
        """Commit ``df`` as partition ``name`` and read it back. A retry overwrites the partition."""
        partition = {name: self.write(df)}
        version = self.commit({**self.latest().parts, **partition}, name, df.schema)
        return self.read(version._replace(parts=partition))

    def write(self, df: DataFrame) -> str:
        """Write ``df`` to a new folder, which is not visible to readers until committed."""
        folder = f"{self._new_folder()}/part=all"
        self._writer(conform_to_schema(df, self.schema) if self.schema else df).save(
            self.folder / folder
        )
        return folder

    def write_parts(self, df: DataFrame, partition_key: Column) -> dict[str, str]:
        """Write ``df`` to one new folder per ``partition_key`` value, without committing.

        Rows are rebalanced by partition key first, so each partition's file count depends on its
        size rather than on the number of tasks.
        """
        folder = self._new_folder()
        schema = StructType([*(self.schema or df.schema)]).add("part", "string")
        rebalanced_df = conform_to_schema(
            df.withColumn("part", partition_key), schema
        ).hint("rebalance", "part")
        self._writer(rebalanced_df).partitionBy("part").save(self.folder / folder)
        return {
            name.removeprefix("part="): f"{folder}/{name}"
            for name in self.folder.names(f"{folder}/part=*")
        }

    def commit(
        self,
        partitions: Mapping[str, str],
        label: str,
        schema: StructType | None = None,
    ) -> TableVersion:
        """Commit ``partitions`` as the next version of the table."""
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label consists of letters, digits, dots and hyphens: {label!r}"
            )
        version = TableVersion(
            self.latest().number + 1, label, self.schema or schema, partitions
        )
        manifest = json.dumps(
            {"schema": version.schema.jsonValue(), "parts": dict(partitions)}
        )
        self.folder.publish_text(
            f"_versions/{version.number:08d}_{label}.json", manifest
        )
        return version

    def leave_column_names(self) -> None:
        """Ensure ``data`` contains a schema-only file, so Spark SQL can always read the folder."""
        if not self.folder.names(f"{_SCHEMA_PARTITION_PATH}/part-*"):
            self._writer(self.read_parts({})).mode("append").save(
                self.folder / _SCHEMA_PARTITION_PATH
            )

    def unused_folders(
        self, keep_versions: int, protected: Iterable[str] = ()
    ) -> list[str]:
        """List folders neither ``protected`` nor used by the last ``keep_versions`` versions.

        Call only while no job is writing.
        """
        if keep_versions < 1:
            raise ValueError("the latest version is always in use")
        retained_files = list(self._version_files("*"))[-keep_versions:]
        used = set(protected).union(
            *(self._load(name).parts.values() for name in retained_files)
        )
        unused = []
        for write_folder in self.folder.names("data/write=w*"):
            folder = f"data/{write_folder}"
            partitions = [
                f"{folder}/{name}" for name in self.folder.names(f"{folder}/part=*")
            ]
            temp_paths = [
                f"{folder}/{name}" for name in self.folder.names(f"{folder}/_temporary")
            ]
            unused += [
                self.folder / name
                for name in partitions + temp_paths
                if name not in used
            ]
        return unused

    def _new_folder(self) -> str:
        # The "w" prefix prevents partition type inference from parsing the ID as a number.
        return f"data/{self.folder.new_name('write=w')}"

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")

    def _version_files(self, label: str, number: str = "*") -> Sequence[str]:
        return self.folder.names(f"_versions/{number}_{label}.json")

    def _load(self, file_name: str | None) -> TableVersion:
        if file_name is None:
            return TableVersion(0, "", self.schema, {})
        number, label = _parse_version_file_name(file_name)
        manifest = json.loads(self.folder.read_text(f"_versions/{file_name}"))
        return TableVersion(
            number, label, StructType.fromJson(manifest["schema"]), manifest["parts"]
        )
