"""Exactly-once appends, upserts and deletes on plain Parquet."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from footfall.operators.joins import lookup
from footfall.operators.ranking import top_per_group
from footfall.sources.files import list_completed_folders, get_hadoop_path

# Tiered compaction factor: every FOLD-th commit compacts the preceding commits, every FOLD-th
# compaction merges the preceding compactions, and so on. Reads open O(log n) folders, and each
# row is rewritten O(log n) times.
FOLD = 8
# Snapshot retention: a DataFrame read from a table stays valid for this many further commits.
GRACE_COMMITS = 16


class _CommitFolder(NamedTuple):
    first: int
    last: int
    path: str


@dataclass(frozen=True)
class AppendTable:
    """A single-writer, append-only table with versioned commits.

    Each commit writes its rows to a new folder that becomes visible once the write completes.
    Commits are therefore atomic and idempotent: an interrupted or replayed one has no effect.

    To limit storage growth, a long-running writer deletes the folders it created once they are
    superseded. It never deletes pre-existing folders.
    """

    spark: SparkSession
    path: str
    schema: str
    _made_here: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding version ``before``."""
        folders = self.folders(before)
        rows = self._scan(folders)
        return (self._merge(rows) if len(folders) > 1 else rows).drop("_version")

    def folders(self, before: int | None = None) -> list[str]:
        """Return the folder paths that :meth:`read` scans."""
        return [
            folder.path for folder in _select_covering_folders(self._finished(), before)
        ]

    def next_version(self) -> int:
        """Return the last committed version plus one, or 0 for a new table."""
        folders = _select_covering_folders(self._finished())
        return folders[0].last + 1 if folders else 0

    def commit(self, version: int, rows: DataFrame) -> None:
        """Append ``rows`` as ``version``, unless the table has already reached that version."""
        folders = _select_covering_folders(self._finished())
        if folders and folders[0].last >= version:
            return
        compaction_span = 1
        while (version + 1) % (compaction_span * FOLD) == 0:
            compaction_span *= FOLD
        to_compact = [
            folder for folder in folders if folder.last > version - compaction_span
        ]
        rows = rows.selectExpr("*", f"{version}L AS _version")
        if to_compact:
            rows = self._merge(
                rows.unionByName(self._scan([folder.path for folder in to_compact]))
            )
        first_version = to_compact[-1].first if to_compact else version
        new_folder = (
            f"{self.path}/{first_version:012d}-{version:012d}-{uuid.uuid4().hex[:8]}"
        )
        self._write(rows, new_folder)
        self._made_here.add(new_folder)
        self._retire_own_folders()

    def superseded_folders(self, grace: int = 1) -> list[str]:
        """Return the folders that are safe to delete because no read or replay needs them.

        The snapshot preceding each of the last ``grace`` commits remains readable.
        """
        completed = self._finished()
        recent_versions = sorted((folder.last for folder in completed), reverse=True)[
            :grace
        ]
        retained = {
            folder
            for before in [None, *recent_versions]
            for folder in _select_covering_folders(completed, before)
        }
        return [folder.path for folder in completed if folder not in retained]

    def _retire_own_folders(self) -> None:
        superseded = set(self.superseded_folders(GRACE_COMMITS))
        for folder in self._made_here & superseded:
            filesystem, hadoop_path = get_hadoop_path(self.spark, folder)
            filesystem.delete(hadoop_path, True)
            self._made_here.remove(folder)

    def _merge(self, rows: DataFrame) -> DataFrame:
        """Merge rows from multiple commits; a no-op for append-only tables."""
        return rows

    def _stored_schema(self) -> str:
        return f"{self.schema}, _version bigint"

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.write.parquet(folder)

    def _scan(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self._stored_schema())
        return reader.parquet(*folders, recursiveFileLookup=True)

    def _finished(self) -> list[_CommitFolder]:
        return [
            _CommitFolder(*map(int, name.split("-")[:2]), f"{self.path}/{name}")
            for name in list_completed_folders(self.spark, self.path)
        ]


@dataclass(frozen=True)
class KeyedTable(AppendTable):
    """A merge-on-read table with one current row per key.

    Rows are deduplicated by the highest ``newest_by`` value, if set, then by the latest commit.
    """

    keys: Sequence[str]
    newest_by: str | None = None

    def read(self, before: int | None = None) -> DataFrame:
        return super().read(before).filter("NOT _deleted").drop("_deleted")

    def read_keys(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but filter to the rows matching ``keys`` before merging."""
        rows = lookup(self._scan(self.folders(before)), keys, self.keys, "left_semi")
        return self._merge(rows).filter("NOT _deleted").drop("_version", "_deleted")

    def commit(
        self, version: int, rows: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``deletes``. Keys must be unique across both."""
        changes = rows.withColumn("_deleted", lit(False))
        if deletes is not None:
            tombstones = deletes.select(*self.keys, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        super().commit(version, changes)

    def _merge(self, rows: DataFrame) -> DataFrame:
        order_by = [desc(name) for name in (self.newest_by, "_version") if name]
        return top_per_group(rows, self.keys, order_by, 1).drop("rank")

    def _stored_schema(self) -> str:
        return f"{super()._stored_schema()}, _deleted boolean"


def _select_covering_folders(
    completed: list[_CommitFolder], before: int | None = None
) -> list[_CommitFolder]:
    """Return the fewest folders that cover all versions preceding ``before``, newest first."""
    selected = []
    for folder in sorted(completed, key=lambda folder: -folder.last):
        if before is None or folder.last < before:
            selected.append(folder)
            before = folder.first
    return selected
