"""Dictionary-encode string ids as integers, for jobs that shuffle each id many times."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64
from pyspark.sql.types import StringType

from footfall.operators.joins import broadcast_if_small, lookup
from footfall.operators.ranking import with_dense_codes
from footfall.scratch import materialize, materialize_with_metric


@dataclass(frozen=True)
class IdEncoding:
    """An order-preserving encoding, so ties break the same way. Only string ids need ``table``."""

    table: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> Self:
        """Build an encoding for a column without nulls. Non-string ids are left unchanged."""
        if not isinstance(rows.schema[column].dataType, StringType):
            return cls(None)
        return cls.numbered(rows, column)

    @classmethod
    def numbered(cls, rows: DataFrame, column: str) -> Self:
        """Assign dense codes to the distinct ids in a column of any type, without nulls."""
        mapping = with_dense_codes(
            rows.select(col(column).alias("_name")).distinct(), "_name"
        )
        return cls(materialize(mapping.withColumnRenamed("code", "_code")))

    def encode(self, rows: DataFrame, *columns: str, how: str = "inner") -> DataFrame:
        """Replace the ids in ``columns`` with their codes. A left join maps unknown ids to null."""
        return self._translated(rows, columns, "_name", "_code", how)

    def decode(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Replace the codes in ``columns`` with the original ids."""
        return self._translated(rows, columns, "_code", "_name", "inner")

    def _translated(
        self, rows: DataFrame, columns: tuple, from_col: str, to_col: str, how: str
    ) -> DataFrame:
        if self.table is None:
            return rows
        for column in columns:
            joined = lookup(rows, self.table, {column: from_col}, how)
            rows = joined.withColumn(column, col(to_col)).drop(to_col)
        return rows


def encode_known_ids(rows: DataFrame, encodings: Mapping[str, IdEncoding]) -> DataFrame:
    """Encode the ids in several columns. Every id must be present in its column's encoding.

    The join key is the id's hash, which avoids shuffling strings with the rows. A column with a
    hash collision falls back to joining on the ids themselves.
    """
    hashed_encodings = {}
    for column, encoding in encodings.items():
        if encoding.table is None:
            continue
        by_hash = encoding.table.groupBy(xxhash64("_name").alias("_name"))
        table, (n_hashes, n_collisions) = materialize_with_metric(
            by_hash.agg(F.min("_code").alias("_code"), count("*").alias("n_ids")),
            "struct(count(*), count_if(n_ids > 1))",
        )
        if not n_collisions:
            hashed_encodings[column] = IdEncoding(
                broadcast_if_small(table.drop("n_ids"), n_hashes)
            )
    rows = rows.withColumns({column: xxhash64(column) for column in hashed_encodings})
    for column, encoding in {**encodings, **hashed_encodings}.items():
        rows = encoding.encode(rows, column)
    return rows


def encode_members(members: DataFrame) -> tuple[DataFrame, IdEncoding, IdEncoding]:
    """Return the members table, materialized if encoded, and its id and element encodings."""
    id_encoding = IdEncoding.of(members, "id")
    element_encoding = IdEncoding.of(members, "element")
    encoded = element_encoding.encode(id_encoding.encode(members, "id"), "element")
    return (
        members if encoded is members else materialize(encoded),
        id_encoding,
        element_encoding,
    )
