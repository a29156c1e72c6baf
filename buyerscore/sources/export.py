"""Lossless export to delimited files for bulk transfer."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from buyerscore.sources.stored_table import StoredTable

# RFC 4180 quoting. Nulls are written as empty fields and empty strings as "".
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    # The default is NUL, which makes the reader drop NUL characters adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Limit file size: multiline CSV is not splittable, so each file is read by a single task.
_ROWS_PER_FILE = 1_000_000


class DelimitedExport(StoredTable):
    """A versioned export folder. Each export replaces the previous one only once fully written."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, sep: str = "|"
    ) -> None:
        super().__init__(spark, path, schema)
        self._options = _CSV_OPTIONS | {"sep": sep}

    def files_folder(self) -> str:
        """Return the folder containing the current export's files, for downstream consumers."""
        (folder,) = self.latest().parts.values()
        return self.folder / folder

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Casting timestamps to strings omits zero fractional seconds, as bulk loaders expect.
        timestamp_columns = [
            name for name, dtype in df.dtypes if dtype == "timestamp_ntz"
        ]
        df = df.withColumns(
            {name: df[name].cast("string") for name in timestamp_columns}
        )
        return df.write.format("csv").options(
            maxRecordsPerFile=_ROWS_PER_FILE, **self._options
        )

    def _reader(self) -> DataFrameReader:
        # Spark reads any field equal to ``nullValue`` as null, which by default includes quoted
        # empty strings. A random sentinel ensures that only unquoted empty fields become null.
        return self.spark.read.format("csv").options(
            multiLine=True,
            mode="FAILFAST",
            enforceSchema=False,
            nullValue=uuid.uuid4().hex,
            **self._options,
        )


def export_delimited(df: DataFrame, path: str, sep: str = "|") -> DelimitedExport:
    """Replace the export at ``path`` with ``df``, writing in parallel with a header per file.

    The previous export's files are deleted only if the current process wrote them. Files from
    earlier processes remain until a cleanup job deletes the paths listed by ``unused_folders``.
    """
    export = DelimitedExport(df.sparkSession, path, df.schema, sep)
    previous_version = export.latest()
    export.replace(df, "export")
    for folder in previous_version.parts.values():
        export.folder.remove_if_own(folder)
    return export
