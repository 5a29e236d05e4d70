"""Operations on sets stored as rows, so that no set has to fit in a single task.

A *members* table has one ``(id, element)`` row for each element of each set, with an
optional ``value`` column. The columns named in ``by`` partition it into independent
collections of sets.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from footfall.functions import bitmaps
from footfall.operators.joins import lookup, add_column_suffix
from footfall.scratch import materialize

_SET_IDENTITY_COLUMNS = ("size", "digest_a", "digest_b")


def build_memberships(df: DataFrame, id_col: str, element_col: str) -> DataFrame:
    """Materialize the distinct ``element_col`` values for each ``id_col``, dropping nulls."""
    return materialize(
        df.selectExpr(f"{id_col} AS id", f"{element_col} AS element")
        .dropna()
        .distinct()
    )


def summarize_sets(
    members: DataFrame, *extra_aggs: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each set's ``size``, bitmap and ``collisions``, plus any SQL ``extra_aggs``."""
    aggregates = ["count(*) AS size", *bitmaps.bitmap_agg_exprs("bit"), *extra_aggs]
    return (
        members.selectExpr("*", f"{bitmaps.bit_position('element')} AS bit")
        .groupBy(*by, "id")
        .agg(*map(expr, aggregates))
        .selectExpr("*", f"size - {bitmaps.BIT_COUNT} AS collisions")
    )


def digest_aggregates(columns_sql: str) -> list[str]:
    """Return SQL aggregates that compute a 128-bit digest of ``columns_sql`` over a set's rows."""
    return [
        f"bit_xor(xxhash64('{half}', {columns_sql})) AS digest_{half}" for half in "ab"
    ]


def get_representatives(sets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the smallest id (``leader``) and set count (``copies``) for each size and digest.

    The leader represents its whole group, so duplicate sets never need to be compared.
    """
    grouped = sets.groupBy(*by, *_SET_IDENTITY_COLUMNS)
    return grouped.agg(F.min("id").alias("leader"), count("*").alias("copies"))


def with_representatives(sets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``leader`` and ``copies`` to every set."""
    return lookup(sets, get_representatives(sets, by), [*by, *_SET_IDENTITY_COLUMNS])


def remap_suffixes(
    names: Iterable[str], old: tuple, new: tuple, is_forward: str
) -> list[str]:
    """Return SQL mapping the two ``old`` suffixes to ``new``, swapped unless ``is_forward`` holds."""
    return [
        f"if({is_forward}, {name}_{original}, {name}_{swapped}) AS {name}_{suffix}"
        for name in names
        for suffix, original, swapped in zip(new, old, reversed(old))
    ]


def join_pair_attributes(
    pairs: DataFrame, table: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``table`` on both ``id_1`` and ``id_2``, suffixing its columns with ``_1`` and ``_2``."""
    return lookup(
        lookup(pairs, add_column_suffix(table, 1), "id_1", how),
        add_column_suffix(table, 2),
        "id_2",
        how,
    )


def symmetrize_pairs(pairs: DataFrame, *columns: str) -> DataFrame:
    """Return every pair ``(id_1, id_2)`` in both directions, with the symmetric ``columns``."""
    return pairs.selectExpr(
        "stack(2, id_1, id_2, id_2, id_1) AS (id_1, id_2)", *columns
    )


def shared_elements(
    pairs: DataFrame, members: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one ``id_1, id_2, element`` row per element in the intersection of each pair.

    ``pairs`` must include the summaries of both sets (see :func:`join_pair_attributes`).
    Only the smaller set is expanded, so pairing with a very large set adds no extra cost.
    If ``members`` has values, the result also includes ``value_1`` and ``value_2``. The
    columns of ``pairs`` named in ``keep`` are passed through.
    """
    sides = ("small", "large")
    oriented = pairs.selectExpr("*", "size_1 <= size_2 AS forward").selectExpr(
        *keep,
        "forward",
        *remap_suffixes(["id"], (1, 2), sides, "forward"),
        *(
            f"if(forward, {word}_2, {word}_1) AS {word}"
            for word in bitmaps.WORD_COLUMNS
        ),
    )
    expanded = lookup(
        oriented, add_column_suffix(members, "small", keep=["element"]), "id_small"
    )
    matched = lookup(
        expanded.filter(bitmaps.may_contain("element")),
        add_column_suffix(members, "large", keep=["element"]),
        ["id_large", "element"],
    )
    per_side_cols = members.drop("element").columns
    return matched.selectExpr(
        *remap_suffixes(per_side_cols, sides, (1, 2), "forward"), "element", *keep
    )
