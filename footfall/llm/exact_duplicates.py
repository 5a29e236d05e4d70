"""Exact duplicates by progressive refinement, with built-in functions only.

Texts are equal if they are identical once A-Z are in lower case. Rows are grouped by length,
those that share a length by a hash of their first characters, and only those that still have
company are folded and hashed in full. Finding the groups shuffles no text.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    lower,
    max_by,
    octet_length,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from footfall.llm.sieve import KeyFilter
from footfall.operators.joins import broadcast_if_small, lookup
from footfall.scratch import materialize_with_metric

PREFIX_CHARACTERS = 256


def ascii_lower(text: Column | str) -> Column:
    """The text with A-Z, and no other letters, in lower case; empty where it is null."""
    text = coalesce(text, lit(""))
    # The built-in is much faster, but only on ASCII does it leave all other letters alone.
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def find_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    carry: Sequence[str] = (),
    prefix_characters: int = PREFIX_CHARACTERS,
    checksum: str | None = None,
) -> DataFrame:
    """For every row: its id, ``keep_id, group_size, kept``, and the columns in ``carry``.

    ``checksum`` names a further column for the folded text's SHA-256. No text is hashed twice.

    Of equal texts, the one with the largest id is kept; a null id is the smallest. Null and
    empty texts form one group. Very long texts are compared to their ends. Repeated rows all count,
    and are ``kept`` together. An empty table gives no rows. Other columns play no part, whatever
    their names.
    """
    rows = docs.select(
        col(doc_id).alias("id"),
        col(text).alias("text"),
        struct(doc_id, *carry).alias("row"),
    )
    digest = [coalesce("full_hash", _full_hash()).alias("digest")] if checksum else []
    hashed = _with_full_hash(rows, prefix_characters).select(
        "id", "row", "full_hash", *digest
    )
    hashed, n_contested = materialize_with_metric(hashed, "count(full_hash)")
    contested = hashed.filter("full_hash IS NOT NULL")
    groups = contested.groupBy("full_hash").agg(
        F.max("id").alias("keep_id"), count("*").alias("group_size")
    )
    alone = hashed.filter("full_hash IS NULL").selectExpr(
        "*", "id AS keep_id", "1L AS group_size"
    )
    grouped = lookup(contested, broadcast_if_small(groups, n_contested), "full_hash")
    return alone.unionByName(grouped).select(
        col("id").alias(doc_id),
        "keep_id",
        "group_size",
        expr("id <=> keep_id AS kept"),
        *(col("row")[name].alias(name) for name in carry),
        *([lower(F.hex("digest")).alias(checksum)] if checksum else []),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    prefix_characters: int = PREFIX_CHARACTERS,
) -> DataFrame:
    """Exactly one row of each group of :func:`duplicate_groups`, with its columns unchanged.

    Rows that are alone by length or prefix are not shuffled, and each task passes on only its
    best row of a group.
    """
    rows = docs.select(
        col(doc_id).alias("id"), col(text).alias("text"), struct("*").alias("row")
    )
    hashed = _with_full_hash(rows, prefix_characters)
    winners = (
        hashed.filter("caught")
        .selectExpr("full_hash", "row", "struct(id, xxhash64(text)) AS precedence")
        .groupBy("full_hash")
        .agg(max_by("row", "precedence").alias("row"))
    )
    return hashed.filter("NOT caught").select("row.*").union(winners.select("row.*"))


def _with_full_hash(rows: DataFrame, prefix_characters: int) -> DataFrame:
    """Add ``full_hash`` to the rows ``caught`` as possible duplicates; it is null for the rest."""
    keyed = rows.withColumns(
        {
            "length": coalesce(octet_length("text"), lit(0)),
            "prefix_hash": xxhash64(
                ascii_lower(substring("text", 1, prefix_characters))
            ),
        }
    )
    keys, most_lengths = materialize_with_metric(
        keyed.select("length", "prefix_hash"), "least(max(length) + 1, count(*))"
    )
    shared_lengths = broadcast_if_small(
        _find_duplicate_keys(keys, "length"), most_lengths
    )
    same_length = lookup(keys, shared_lengths, "length", "semi")
    survivors = KeyFilter.of(_find_duplicate_keys(same_length, "length", "prefix_hash"))
    full_hash = when(col("caught"), _full_hash())
    return survivors.mark(keyed, "length", "prefix_hash").withColumn(
        "full_hash", full_hash
    )


def _full_hash() -> Column:
    return unhex(sha2(ascii_lower("text"), 256))


def _find_duplicate_keys(keys: DataFrame, *columns: str) -> DataFrame:
    return keys.groupBy(*columns).count().filter("count > 1").drop("count")
