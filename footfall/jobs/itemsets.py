"""Jobs that mine frequent itemsets from a CSV of visits."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.baskets import basket_items
from footfall.operators.itemsets.mining import frequent_itemsets
from footfall.operators.itemsets.two_pass import chunk_by_hash, mine_in_two_passes
from footfall.scratch import materialize
from footfall.sources import reports
from footfall.sources.readers import read_interactions

# Maps each case to its (basket key column, item column).
CASES = {1: ("user_id", "business_id"), 2: ("business_id", "user_id")}


def mine_itemsets(
    spark: SparkSession,
    case: int,
    support: int,
    interactions: str,
    output: str,
    *,
    chunks: int = 1,
) -> DataFrame:
    """Report frequent itemsets of businesses (case 1) or of users (case 2)."""
    if case not in CASES:
        raise ValueError(f"The case must be one of {list(CASES)}, not {case}.")
    baskets = basket_items(read_interactions(spark, interactions), *CASES[case])
    return _run_itemset_mining(baskets, support, output, chunks)


def mine_active_itemsets(
    spark: SparkSession,
    more_than: int,
    support: int,
    interactions: str,
    output: str,
    *,
    chunks: int = 1,
) -> DataFrame:
    """Report frequent itemsets of businesses for users whose visit count exceeds a threshold."""
    baskets = basket_items(read_interactions(spark, interactions), *CASES[1], more_than)
    return _run_itemset_mining(baskets, support, output, chunks)


def _run_itemset_mining(
    baskets: DataFrame, support: int, output: str, chunks: int
) -> DataFrame:
    """Mine frequent itemsets and write the report.

    Mining is distributed within each chunk, so a single chunk is enough and skips the second pass.
    """
    if chunks == 1:
        candidates = frequent = materialize(frequent_itemsets(baskets, support))
    elif 1 < chunks < support:
        candidates, frequent = mine_in_two_passes(
            baskets, support, chunk_by_hash(chunks)
        )
    else:
        raise ValueError(
            f"A support of {support} cannot be divided among {chunks} chunks."
        )
    reports.write_itemset_report(candidates, frequent, output)
    return frequent
