"""Skew-tolerant joins, for data where one key accounts for a large share of the rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from footfall.scratch import materialize_with_metric
from footfall.sources.files import largest_input_bytes

# Row limit for broadcasting a narrow table (a few key and numeric columns).
MAX_BROADCAST_ROWS = 1_000_000
TASK_BYTES = 32 << 20


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Null-safe equi-join ``rows`` with ``table``, keeping the key columns of ``rows``.

    ``on`` names the join keys, or maps key columns of ``rows`` to those of ``table``.

    Adaptive query execution (AQE) splits a skewed partition only if the join has its own
    shuffles, and a plain join reuses the partitioning of an adjacent aggregation. Null-safe
    keys hash differently, so this join is always eligible for skew splitting.
    """
    if not isinstance(on, Mapping):
        on = {key: key for key in ([on] if isinstance(on, str) else on)}
    aliases = {key: f"_key_{key}" for key in on.values()}
    condition = " AND ".join(
        f"{left} <=> {aliases[right]}" for left, right in on.items()
    )
    return rows.join(table.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def broadcast_if_small(table: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``n_rows``, its maximum row count, is small."""
    return broadcast(table) if n_rows <= MAX_BROADCAST_ROWS else table


def materialize_join_side(table: DataFrame) -> DataFrame:
    """Materialize and count a narrow table, adding a broadcast hint if it is small."""
    return broadcast_if_small(*materialize_with_metric(table))


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` with a best-effort broadcast semi-join on ``keys``, which must be non-null.

    ``rows`` is never shuffled, so it is returned unfiltered if the keys are too many to broadcast.
    """
    keys, n_keys = materialize_with_metric(keys.distinct())
    if n_keys > MAX_BROADCAST_ROWS:
        return rows
    return rows.join(broadcast(keys), keys.columns, "semi").select(rows.columns)


def add_column_suffix(
    df: DataFrame, suffix: int | str, keep: Sequence[str] = ()
) -> DataFrame:
    """Append ``_suffix`` to every column name except those in ``keep``."""
    return df.toDF(
        *(name if name in keep else f"{name}_{suffix}" for name in df.columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def task_count(df: DataFrame) -> int:
    """Return the task count for a stage that does far more work than its input size suggests.

    AQE sizes partitions by input bytes and would coalesce such a stage into a few tasks.
    Use one task per core or per ``TASK_BYTES`` of the largest input of ``df``, whichever is more.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(n_cores, largest_input_bytes(df) // TASK_BYTES)
