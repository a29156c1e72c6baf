"""Publish versioned tables as stable Spark SQL views that can be queried without this package.

No data is copied. An *edition* is a small manifest listing each table's current data folders, and
each view reads the folders listed in the latest edition::

    <folder>/editions/00000007.json      one manifest per publication with changes
    <folder>/views.sql                   written once; can be run in any session

The view definitions never change, so they can also be stored in a metastore. All tables switch to
a new edition atomically, and partition pruning skips folders that the edition does not list.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from buyerscore.sources.files import Folder
from buyerscore.sources.stored_table import StoredTable

VIEW_PREFIX = "buyerscore_"
SCRIPT = "views.sql"


class TablePublisher:
    """Publishes editions of a set of versioned tables. Each table must have a declared schema."""

    def __init__(self, folder: Folder, tables: Mapping[str, StoredTable]) -> None:
        self.folder = folder
        self._tables = tables

    def folders(self) -> dict[str, list[str]]:
        """Return each table's folders in the latest edition, or ``{}`` if none is published."""
        editions = self.folder.names("editions/*.json")
        if not editions:
            return {}
        return json.loads(self.folder.read_text(f"editions/{editions[-1]}"))["folders"]

    def update(self) -> None:
        """Publish the latest version of each table. This operation is idempotent."""
        current = {
            name: sorted(t.latest().parts.values()) for name, t in self._tables.items()
        }
        if current != self.folders():
            for table in self._tables.values():
                table.leave_column_names()
            edition_number = len(self.folder.names("editions/*.json")) + 1
            manifest = json.dumps({"number": edition_number, "folders": current})
            self.folder.publish_text(f"editions/{edition_number:08d}.json", manifest)
        if not self.folder.names(SCRIPT):
            self.folder.publish_text(
                SCRIPT, "".join(f"{sql};\n" for sql in self.statements())
            )

    def statements(
        self, prefix: str = VIEW_PREFIX, temporary: bool = True
    ) -> list[str]:
        """Return DDL that creates a temporary or permanent ``<prefix><table>`` view per table."""
        return [
            f"CREATE OR REPLACE {'TEMPORARY ' * temporary}VIEW {prefix}{name} AS\n"
            f"SELECT {', '.join(table.schema.names)}\n"
            f"FROM parquet.`{table.folder.address('data')}`\n"
            f"WHERE array_contains(\n"
            f"  (SELECT max_by(folders.{name}, number)\n"
            f"   FROM json.`{self.folder.address('editions')}`),\n"
            f"  concat('data/write=', write, '/part=', part))"
            for name, table in self._tables.items()
        ]
