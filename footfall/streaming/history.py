"""Stream history tables, hash-partitioned so that small batches can prune most partitions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, pmod, xxhash64

from footfall.operators.joins import lookup
from footfall.sources.committed import AppendTable, KeyedTable
from footfall.sources.files import glob_paths

# Each commit uses enough key hash bits for its partitions to average at most this many rows.
PART_ROWS = 1_000_000


@dataclass(frozen=True)
class History(AppendTable):
    """A table whose commits are partitioned by the low bits of a hash of ``key``.

    Partition size stays constant as the table grows, so a key lookup reads the matching rows
    plus about ``PART_ROWS`` others in each of the table's few directories.
    """

    key: str

    def having(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return rows whose key is in the materialized ``keys``, reading only their partitions."""
        return self._versions_of(keys, before).drop("_version")

    def _versions_of(self, keys: DataFrame, before: int | None) -> DataFrame:
        partitions = [
            partition
            for folder in self.folders(before)
            for partition in self._parts(folder)
        ]
        if bits := {part_id.bit_length() - 1 for part_id, _ in partitions} - {0}:
            part_ids = array(*map(self._part, bits))
            # Safe to collect: the result is bounded by the number of possible partitions.
            matched_ids = {
                row[0] for row in keys.select(explode(part_ids)).distinct().collect()
            }
            partitions = [
                (part_id, path)
                for part_id, path in partitions
                if part_id == 1 or part_id in matched_ids
            ]
        return lookup(
            self._scan([path for _, path in partitions]), keys, self.key, "left_semi"
        )

    def _part(self, bits: int) -> Column:
        """Return the partition ID: the key hash's low ``bits``, after a 1 bit marking the width."""
        return pmod(xxhash64(self.key), lit(1 << bits)) + (1 << bits)

    def _parts(self, folder: str) -> list[tuple[int, str]]:
        paths = glob_paths(self.spark, f"{folder}/part=*")
        return [(int(path.rpartition("=")[2]), path) for path in paths] or [(1, folder)]

    def _write(self, rows: DataFrame, folder: str) -> None:
        bits = (rows.count() // PART_ROWS).bit_length()
        if not bits:
            super()._write(rows, folder)
            return
        # Rebalance to write one file per partition while splitting skewed partitions across tasks.
        partitioned_df = rows.withColumn("part", self._part(bits)).hint(
            "rebalance", "part"
        )
        partitioned_df.sortWithinPartitions("part", self.key).write.partitionBy(
            "part"
        ).parquet(folder)


@dataclass(frozen=True)
class HashPartitionedKeyedTable(KeyedTable, History):
    """A table with primary key ``keys``, hash-partitioned by ``key``, one of those columns."""

    def having(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the current rows for ``keys``, merging the versions of those rows only."""
        current_df = self._merge(self._versions_of(keys, before))
        return current_df.filter("NOT _deleted").drop("_version", "_deleted")
