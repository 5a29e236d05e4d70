"""Recommend items by applying association rules to baskets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from footfall.operators.itemsets.containment import (
    find_containing_baskets,
    with_set_key,
)
from footfall.operators.joins import lookup
from footfall.scratch import materialize


def suggest_items(rules: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return ``basket, item, n_rules`` for each recommended item not already in the basket.

    ``antecedent, support, confidence`` describe the best matching rule, ranked by highest
    confidence, then highest support, then shortest and lexicographically smallest antecedent.
    """
    rules = materialize(
        with_set_key(rules, "antecedent").withColumnRenamed("consequent", "item")
    )
    matched_rules = lookup(find_containing_baskets(rules, baskets), rules, "set_key")
    best_rule_expr = "min(struct(-confidence, -support, size, antecedent, support, confidence)) AS best"
    return (
        lookup(matched_rules, baskets, ["basket", "item"], "anti")
        .groupBy("basket", "item")
        .agg(count("*").alias("n_rules"), expr(best_rule_expr))
        .select(
            "basket",
            "item",
            "n_rules",
            "best.antecedent",
            "best.support",
            "best.confidence",
        )
    )
