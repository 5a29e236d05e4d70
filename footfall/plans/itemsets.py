"""Plans for market basket analysis and frequent itemset mining."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import itemsets as jobs
from footfall.operators.baskets import basket_items, basket_lists
from footfall.operators.itemsets import (
    containment,
    lattice,
    mining,
    suggestions,
    two_pass,
)
from footfall.operators.kinds import stack_by_kind
from footfall.operators.sketches import basket_size_quantiles
from footfall.operators.states import with_state
from footfall.plans.arguments import job_paths
from footfall.scratch import materialize, new_scratch_path
from footfall.sources import reports
from footfall.sources.data_folder import read_table

MIN_SUPPORT = 8
# Minimum support when mining a subset of baskets (active users or a single state).
SUBSET_MIN_SUPPORT = 6
# Global minimum support for SON mining, split proportionally between the two chunks.
CHUNKED_MIN_SUPPORT = 10
# An active user has more visits than this.
ACTIVE_USER_THRESHOLD = 15


def baskets_both_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build baskets of businesses per user and of users per business."""
    visits = stack_by_kind(read_table(spark, data_dir, "interactions"))
    return basket_lists(visits, "id", "partner", by=["kind"]).selectExpr(
        "kind", "basket AS id", "items AS members", "size", "n_rows"
    )


def active_user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a basket of visited businesses for each active user."""
    visits = read_table(spark, data_dir, "interactions")
    return basket_lists(
        visits, "user_id", "business_id", ACTIVE_USER_THRESHOLD
    ).selectExpr("basket AS user_id", "n_rows", "items AS business_ids", "size")


def approx_basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate basket size quantiles to help choose minimum supports and thresholds."""
    visits = read_table(spark, data_dir, "interactions")
    return basket_size_quantiles(visits, [25, 50, 75, 90, 99, 100])


def itemsets_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of businesses, with one basket per user."""
    return jobs.mine_itemsets(spark, 1, MIN_SUPPORT, *_get_job_paths(spark, data_dir))


def itemsets_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of users, with one basket per business."""
    return jobs.mine_itemsets(spark, 2, MIN_SUPPORT, *_get_job_paths(spark, data_dir))


def itemsets_of_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of businesses from the baskets of active users."""
    return jobs.mine_active_itemsets(
        spark,
        ACTIVE_USER_THRESHOLD,
        SUBSET_MIN_SUPPORT,
        *_get_job_paths(spark, data_dir),
    )


def itemsets_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent business itemsets per state, among users with over five visits in that state."""
    visits = with_state(
        read_table(spark, data_dir, "interactions"),
        read_table(spark, data_dir, "businesses"),
    )
    baskets = basket_items(visits, "user_id", "business_id", more_than=5, by=["state"])
    return mining.frequent_itemsets(baskets, SUBSET_MIN_SUPPORT, by=["state"])


def frequent_business_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent business pairs with the support of the pair and of each business."""
    pairs = mining.frequent_pairs(_read_baskets(spark, data_dir), MIN_SUPPORT)
    return pairs.withColumnsRenamed(
        {"item_1": "business_id_1", "item_2": "business_id_2"}
    )


def itemset_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate candidates that extend frequent itemsets by one item and flag the frequent ones."""
    baskets = _read_baskets(spark, data_dir)
    candidates = lattice.generate_candidates(_mine_frequent_itemsets(baskets))
    keyed_candidates = materialize(containment.with_set_key(candidates, "itemset"))
    return containment.with_support(keyed_candidates, baskets).selectExpr(
        "itemset", "size", "support", f"support >= {MIN_SUPPORT} AS frequent"
    )


def son_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first SON pass, returning itemsets that are frequent in either of two chunks."""
    baskets = _read_baskets(spark, data_dir)
    return two_pass.chunk_candidates(
        baskets, CHUNKED_MIN_SUPPORT, two_pass.chunk_by_initial(2)
    )


def itemset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SON report and return its entries: candidates, then frequent itemsets."""
    pass_results = two_pass.mine_in_two_passes(
        _read_baskets(spark, data_dir),
        CHUNKED_MIN_SUPPORT,
        two_pass.chunk_by_initial(2),
    )
    reports.write_itemset_report(*pass_results, new_scratch_path(spark, "itemsets"))
    return reports.format_itemset_entries(*pass_results)


def itemset_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frequent itemsets by size at several minimum support thresholds."""
    min_supports = [6, 8, 10, 20]
    frequent_itemsets = mining.frequent_itemsets(
        _read_baskets(spark, data_dir), min(min_supports)
    )
    return lattice.level_counts(frequent_itemsets, min_supports)


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed frequent itemsets, flagging the maximal ones."""
    return lattice.closed_itemsets(
        _mine_frequent_itemsets(_read_baskets(spark, data_dir))
    )


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between visited businesses with a confidence of at least 0.5."""
    baskets = _read_baskets(spark, data_dir)
    return lattice.association_rules(
        _mine_frequent_itemsets(baskets), baskets, min_confidence=0.5
    )


def recommend_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend unvisited businesses to each user, with the best association rule for each."""
    baskets = _read_baskets(spark, data_dir)
    rules = lattice.association_rules(
        _mine_frequent_itemsets(baskets), baskets, min_confidence=0.5
    )
    # Skip rules with confidence 1: every matching basket already contains the consequent.
    recommendations = suggestions.suggest_items(
        rules.filter("confidence < 1").drop("lift"), baskets
    )
    return recommendations.withColumnsRenamed(
        {"basket": "user_id", "item": "business_id"}
    )


def watched_set_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each watched set, count the users who visited all of its businesses."""
    support_counts = containment.with_support(
        _watched(spark, data_dir), _read_baskets(spark, data_dir)
    )
    return support_counts.select("set_id", "size", "support")


def watched_set_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each watched set, return the users who visited all of its businesses."""
    matches = containment.with_baskets(
        _watched(spark, data_dir), _read_baskets(spark, data_dir)
    )
    return matches.selectExpr("set_id", "basket AS user_id", "basket_size")


def _get_job_paths(spark: SparkSession, data_dir: str) -> list[str]:
    return job_paths(spark, data_dir, "interactions")


def _read_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_items(
        read_table(spark, data_dir, "interactions"), "user_id", "business_id"
    )


def _mine_frequent_itemsets(baskets: DataFrame) -> DataFrame:
    return materialize(mining.frequent_itemsets(baskets, MIN_SUPPORT))


def _watched(spark: SparkSession, data_dir: str) -> DataFrame:
    return containment.with_set_key(
        read_table(spark, data_dir, "watched_sets"), "business_ids"
    )
