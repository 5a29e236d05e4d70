"""Find and count the baskets that contain given itemsets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, count, expr, size

from footfall.operators.joins import lookup
from footfall.operators.ranking import top_per_group
from footfall.scratch import materialize


def with_set_key(df: DataFrame, items_col: str) -> DataFrame:
    """Add ``itemset`` (sorted distinct non-null ``items_col`` values), ``size`` and ``set_key``.

    The key is a hash of the itemset, so duplicate itemsets are searched only once and large
    arrays are not carried through the joins.
    """
    itemset = expr(
        f"sort_array(array_distinct(array_compact(coalesce({items_col}, array()))))"
    )
    return df.withColumn("itemset", itemset).withColumns(
        {"size": size("itemset"), "set_key": expr("unhex(sha1(to_json(itemset)))")}
    )


def find_containing_baskets(
    itemsets: DataFrame, baskets: DataFrame, *extra_aggs: str
) -> DataFrame:
    """Return ``set_key, basket`` for every basket that contains a non-empty keyed itemset.

    Only baskets with the itemset's least frequent item are checked. ``extra_aggs`` are SQL
    aggregate expressions over the matched rows of ``baskets``.
    """
    items = itemsets.selectExpr(
        "set_key", "size", "explode(itemset) AS item"
    ).distinct()
    item_counts = lookup(items, baskets.groupBy("item").count(), "item", "left")
    rarest = top_per_group(
        item_counts, ["set_key"], [asc_nulls_first("count"), "item"], 1
    )
    query_items = materialize(
        lookup(items, rarest.selectExpr("set_key", "item AS rarest"), "set_key")
    )
    candidates = lookup(
        baskets.selectExpr("item AS rarest", "basket"), query_items, "rarest"
    )
    return (
        lookup(candidates, baskets, ["item", "basket"])
        .groupBy("set_key", "size", "basket")
        .agg(count("*").alias("n_held"), *map(expr, extra_aggs))
        .filter("n_held = size")
        .drop("n_held", "size")
    )


def with_support(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """Add ``support``, the number of baskets containing each keyed itemset (null if empty)."""
    counts = find_containing_baskets(itemsets, baskets).groupBy("set_key").count()
    support = expr("if(size > 0, coalesce(count, 0), NULL)")
    return (
        lookup(itemsets, counts, "set_key", "left")
        .withColumn("support", support)
        .drop("count")
    )


def with_baskets(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """Join each keyed itemset to every ``basket`` that contains it, adding ``basket_size``."""
    sizes = baskets.groupBy("basket").agg(count("*").alias("basket_size"))
    return lookup(
        itemsets,
        lookup(find_containing_baskets(itemsets, baskets), sizes, "basket"),
        "set_key",
    )
