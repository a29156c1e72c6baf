"""Find and vacuum files that are no longer referenced by any stored table.

Run these functions only while no job is writing under the root. They select only folders that no
current version references, so an interruption cannot cause data loss.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from buyerscore.sources.files import Folder
from buyerscore.sources.rating_store import RatingStore
from buyerscore.sources.stored_table import StoredTable

_RATING_STORE_FOLDERS = {
    "features",
    "ratings",
    "history",
    "snapshots",
    "report",
    "published",
}
_STREAM_INTERNAL_FOLDERS = {"checkpoint", "landing", "queue"}


def unused_folders(spark: SparkSession, root: str, keep_versions: int = 1) -> list[str]:
    """Recursively list the unreferenced folders of all stored outputs under ``root``.

    Covers rating stores, exports, shipment stores, state tables, models and streaming tables.
    """
    folder = Folder(spark, root)
    table = StoredTable(spark, root)
    store = RatingStore(spark, root)
    if table.exists():
        return table.unused_folders(keep_versions)
    is_store = store.history.exists() or store.report["summary"].exists()
    unused = store.unused_folders(keep_versions) if is_store else []
    for name in folder.subfolders():
        if name not in _STREAM_INTERNAL_FOLDERS and not (
            is_store and name in _RATING_STORE_FOLDERS
        ):
            unused += unused_folders(spark, folder / name, keep_versions)
    return unused


def remove_unused_folders(
    spark: SparkSession, root: str, keep_versions: int = 1
) -> list[str]:
    """Delete unused folders written by the current process and return their paths.

    Folders left by earlier processes are never deleted here and still appear in ``unused_folders``.
    """
    folder = Folder(spark, root)
    unused = unused_folders(spark, folder.path, keep_versions)
    return [
        path for path in unused if folder.remove_if_own(path.removeprefix(folder / ""))
    ]
