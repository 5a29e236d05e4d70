"""Mine all frequent itemsets from materialized ``basket, item`` rows.

The search space is a prefix tree. An item's branch is its projected database: the baskets
containing that item, restricted to the more frequent items that form a frequent pair with
it. Each branch is a smaller instance of the same problem (Zaki, 2000). Joins split the
problem into branches, and small branches are mined within a single task. Large branches
have their baskets deduplicated and are split again if still too large. High-frequency
items come last in the ordering, so their own branches are nearly empty. Neither a basket
nor the list of frequent items ever has to fit on one machine.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from footfall.operators.itemsets import kernel
from footfall.operators.joins import lookup, task_count, union_all
from footfall.operators.overlap import SetIndex, Threshold
from footfall.operators.sets import digest_aggregates, get_representatives
from footfall.operators.shipping import register_pickle_by_value
from footfall.scratch import materialize, materialize_with_metric

register_pickle_by_value(kernel)

# Maximum number of (item, basket) rows in a branch that is mined within a single task.
MAX_BRANCH_ROWS = 50_000


def frequent_items(
    baskets: DataFrame, min_support: int | str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``item, support`` for items that appear in at least ``min_support`` baskets."""
    supports = baskets.groupBy(*by, "item").agg(count("*").alias("support"))
    return supports.filter(f"support >= {min_support}")


def frequent_pairs(
    baskets: DataFrame, min_support: int | str, by: Sequence[str] = ()
) -> DataFrame:
    """Return frequent pairs ``item_1 < item_2`` with their ``support`` and each item's support."""
    members = baskets.selectExpr(*by, "item AS id", "basket AS element")
    pairs = SetIndex.of(members, by).pairs(Threshold(common=min_support))
    return pairs.selectExpr(
        *by,
        "id_1 AS item_1",
        "id_2 AS item_2",
        "common AS support",
        "size_1 AS support_1",
        "size_2 AS support_2",
    )


def frequent_itemsets(
    baskets: DataFrame,
    min_support: int | str,
    by: Sequence[str] = (),
    max_branch_rows: int = MAX_BRANCH_ROWS,
) -> DataFrame:
    """Return ``itemset, size, support`` for every itemset in at least ``min_support`` baskets.

    Each group defined by the ``by`` columns is mined independently, and ``min_support`` may
    be the name of one of those columns.
    """
    with_prefix = baskets.selectExpr("*", "slice(array(item), 1, 0) AS stem")
    results = union_all(
        _search(with_prefix, min_support, [*by, "stem"], max_branch_rows)
    )
    itemsets = results.selectExpr("*", "sort_array(concat(stem, suffix)) AS itemset")
    return itemsets.selectExpr(*by, "itemset", "size(itemset) AS size", "support")


def _search(
    baskets: DataFrame, min_support: int | str, group_cols: list[str], max_rows: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of frequent ``suffix, support`` rows for each group's prefix (``stem``)."""
    branch_cols = [*group_cols, "head"]
    while True:
        singletons = frequent_items(baskets, min_support, group_cols)
        yield singletons.selectExpr(*group_cols, "array(item) AS suffix", "support")

        pairs = materialize(_oriented_pairs(baskets, min_support, group_cols))
        small, oversized = _split_oversized_groups(
            pairs, branch_cols, f"sum(support) > {max_rows}"
        )
        projected = _project_baskets(small, baskets, group_cols).selectExpr(
            "*", "1L AS copies"
        )
        yield _mine_in_tasks(projected, min_support, group_cols)
        if oversized is None:
            return

        large = lookup(pairs, oversized, branch_cols, "left_semi")
        baskets = materialize(_project_baskets(large, baskets, group_cols))
        deduplicated = materialize(_deduplicate_baskets(baskets, group_cols))
        small, oversized = _split_oversized_groups(
            deduplicated, group_cols, f"count(*) > {max_rows}"
        )
        yield _mine_in_tasks(small, min_support, group_cols)
        if oversized is None:
            return
        baskets = materialize(lookup(baskets, oversized, group_cols, "left_semi"))


def _split_oversized_groups(
    df: DataFrame, keys: list[str], oversized_expr: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of groups that fit in a task, and the oversized groups' keys (or None)."""
    flagged = df.groupBy(*keys).agg(expr(f"{oversized_expr} AS too_large"))
    oversized, n_oversized = materialize_with_metric(flagged.filter("too_large"))
    return (
        (lookup(df, oversized, keys, "left_anti"), oversized)
        if n_oversized
        else (df, None)
    )


def _deduplicate_baskets(baskets: DataFrame, group_cols: list[str]) -> DataFrame:
    """Keep one representative of each set of identical baskets, with its number of ``copies``."""
    digests = baskets.groupBy(*group_cols, col("basket").alias("id")).agg(
        *map(expr, ["count(*) AS size", *digest_aggregates("item")])
    )
    representatives = get_representatives(digests, group_cols).selectExpr(
        *group_cols, "leader AS basket", "copies"
    )
    return lookup(baskets, representatives, [*group_cols, "basket"])


def _oriented_pairs(
    baskets: DataFrame, min_support: int | str, group_cols: list[str]
) -> DataFrame:
    """Return frequent pairs as ``head, item, support``, with the less frequent item as ``head``."""
    return frequent_pairs(baskets, min_support, group_cols).selectExpr(
        *group_cols,
        "if(support_1 <= support_2, item_1, item_2) AS head",
        "if(support_1 <= support_2, item_2, item_1) AS item",
        "support",
    )


def _project_baskets(
    pairs: DataFrame, baskets: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Return the baskets containing both items of each pair, with ``head`` appended to ``stem``."""
    with_head = lookup(
        pairs, baskets.withColumnRenamed("item", "head"), [*group_cols, "head"]
    )
    with_both = lookup(with_head, baskets, [*group_cols, "item", "basket"], "left_semi")
    return with_both.withColumn("stem", expr("array_append(stem, head)")).select(
        *baskets.columns
    )


def _mine_in_tasks(
    baskets: DataFrame, min_support: int | str, group_cols: list[str]
) -> DataFrame:
    branches = (
        baskets.repartition(task_count(baskets), *group_cols)
        .groupBy(*group_cols)
        .agg(expr("collect_list(struct(item, basket, copies)) AS occurrences"))
        .selectExpr("*", f"{min_support} AS needed")
    )
    schema = baskets.selectExpr(
        *group_cols, "array(item) AS suffix", "bigint(NULL) AS support"
    ).schema
    return branches.mapInArrow(kernel.mine_branches, schema)
