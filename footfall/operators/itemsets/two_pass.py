"""Two-pass mining over chunks of baskets (SON; Savasere, Omiecinski and Navathe, 1995).

A globally frequent itemset must meet the proportionally scaled support threshold in at least
one chunk. Chunks are derived from the basket id, so candidates do not depend on partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_distinct, expr

from footfall.operators.itemsets.containment import with_set_key, with_support
from footfall.operators.itemsets.mining import frequent_itemsets
from footfall.operators.joins import lookup
from footfall.scratch import materialize


def chunk_by_initial(n_chunks: int) -> Column:
    """Assign baskets to chunks by the code point of their id's first character."""
    return expr(f"ascii(basket) % {n_chunks}")


def chunk_by_hash(n_chunks: int) -> Column:
    """Assign baskets to chunks by hashing their ids, for an even split with any id format."""
    return expr(f"pmod(xxhash64(basket), {n_chunks})")


def mine_in_two_passes(
    baskets: DataFrame, min_support: int, chunk_col: Column
) -> tuple[DataFrame, DataFrame]:
    """Materialize and return the candidates from all chunks and the globally frequent itemsets."""
    candidates = materialize(chunk_candidates(baskets, min_support, chunk_col))
    return candidates, materialize(confirm_candidates(candidates, baskets, min_support))


def chunk_candidates(
    baskets: DataFrame, min_support: int, chunk_col: Column
) -> DataFrame:
    """First pass: return ``itemset, size, n_chunks`` for itemsets frequent in at least one chunk.

    A chunk with ``n`` of ``N`` baskets uses a support threshold of ``min_support * n / N``.
    Keep this at 3 or more: at 1, every subset of every basket becomes a candidate.
    """
    chunked = baskets.withColumn("chunk", chunk_col)
    # The unpartitioned window is safe because its input has only one row per chunk.
    thresholds = materialize(
        chunked.groupBy("chunk")
        .agg(count_distinct("basket").alias("n"))
        .selectExpr("*", "sum(n) OVER () AS total")
        .selectExpr(
            "chunk", f"({min_support} * n + total - 1) div total AS chunk_support"
        )
    )
    with_thresholds = lookup(chunked, thresholds, "chunk")
    local_itemsets = frequent_itemsets(
        with_thresholds, "chunk_support", by=["chunk", "chunk_support"]
    )
    return local_itemsets.groupBy("itemset", "size").agg(
        expr("int(count(*)) AS n_chunks")
    )


def confirm_candidates(
    candidates: DataFrame, baskets: DataFrame, min_support: int
) -> DataFrame:
    """Second pass: return ``itemset, size, support`` for the globally frequent candidates."""
    supports = with_support(with_set_key(candidates, "itemset"), baskets)
    return supports.filter(f"support >= {min_support}").select(
        "itemset", "size", "support"
    )
