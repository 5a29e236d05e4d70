"""Results derived from a complete, materialized table of frequent ``itemset, size, support``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, expr, lit

from footfall.operators.joins import lookup
from footfall.operators.ranking import top_per_group


def level_counts(frequent: DataFrame, min_supports: Sequence[int]) -> DataFrame:
    """Return the itemset count and maximum support for each support threshold and itemset size."""
    return (
        frequent.withColumn("min_support", explode(lit(list(min_supports))))
        .filter("support >= min_support")
        .groupBy("min_support", "size")
        .agg(count("*").alias("n_itemsets"), F.max("support").alias("max_support"))
    )


def closed_itemsets(frequent: DataFrame) -> DataFrame:
    """Return itemsets with no superset of equal support; ``maximal`` if no superset is frequent."""
    supersets = _explode_subsets(frequent).selectExpr(
        "subset AS itemset", "support AS above"
    )
    return (
        frequent.unionByName(supersets, allowMissingColumns=True)
        .groupBy("itemset")
        .agg(F.max("support").alias("support"), F.max("above").alias("above"))
        .filter("above IS NULL OR above < support")
        .selectExpr(
            "itemset", "size(itemset) AS size", "support", "above IS NULL AS maximal"
        )
    )


def association_rules(
    frequent: DataFrame, baskets: DataFrame, min_confidence: float
) -> DataFrame:
    """Generate ``antecedent -> consequent`` rules with their support, confidence and lift."""
    antecedents = frequent.selectExpr("itemset AS subset", "support AS subset_support")
    items = frequent.filter("size = 1").selectExpr(
        "itemset[0] AS item", "support AS item_support"
    )
    n_baskets = baskets.agg(count_distinct("basket")).scalar()
    rules = (
        lookup(_explode_subsets(frequent), antecedents, "subset")
        .withColumn("confidence", expr("support / subset_support"))
        .filter(col("confidence") >= min_confidence)
    )
    return lookup(rules, items, "item").select(
        col("subset").alias("antecedent"),
        col("item").alias("consequent"),
        "support",
        "confidence",
        (col("confidence") / (col("item_support") / n_baskets)).alias("lift"),
    )


def generate_candidates(frequent: DataFrame) -> DataFrame:
    """Return every ``itemset`` of size k >= 3 whose subsets of size k - 1 are all frequent.

    This is Apriori candidate generation for all levels at once. An item that extends an
    itemset must also extend each of its subsets, so only the subset with the fewest
    extensions is expanded. This avoids the large fan-out of high-frequency items.
    """
    subsets = _explode_subsets(frequent)
    extension_counts = lookup(subsets, subsets.groupBy("subset").count(), "subset")
    most_selective = top_per_group(
        extension_counts, ["itemset"], ["count", "item"], 1
    ).drop("item")
    candidates = (
        lookup(most_selective, subsets.select("subset", "item"), "subset")
        .filter("item > element_at(itemset, -1)")
        .selectExpr(
            "array_append(itemset, item) AS itemset", "size(itemset) + 1 AS size"
        )
    )
    frequent_subsets = lookup(
        _explode_subsets(candidates), frequent, {"subset": "itemset"}, "left_semi"
    )
    return (
        frequent_subsets.groupBy("itemset")
        .count()
        .filter("count = size(itemset)")
        .select("itemset")
    )


def _explode_subsets(itemsets: DataFrame) -> DataFrame:
    """Explode itemsets of size >= 2 into one row per ``item``, with the ``subset`` excluding it."""
    return (
        itemsets.filter("size > 1")
        .selectExpr("*", "explode(itemset) AS item")
        .selectExpr("*", "array_remove(itemset, item) AS subset")
    )
