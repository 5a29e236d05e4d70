"""Exact set similarity join: find pairs of sets with many elements in common.

The user graph, frequent pairs, Jaccard similarity and Pearson weights are all built on it.

A self-join on every shared element would pair all visitors of a popular business.
Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) avoids this: each set withholds a
*suffix* of its most popular elements, too short to reach the threshold on its own. Two
matching sets still join on a rarer element of their *prefixes*, and a bitmap filter prunes
false positives. Suffix elements are then looked up for the remaining candidates only.

Dense sets would still join on many elements. They carry :mod:`footfall.operators.runs`,
so that the join emits only the first match of each pair.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from footfall.functions import bitmaps
from footfall.operators import runs, tiles
from footfall.operators.joins import lookup, add_column_suffix, union_all
from footfall.operators.sets import (
    digest_aggregates,
    remap_suffixes,
    summarize_sets,
    with_representatives,
)
from footfall.scratch import materialize, materialize_with_metric

# Elements are binned by the number of sets that contain them: tier 0 below POPULAR, and one
# more tier for each factor of TIER_STEP. Suffixes consist of whole tiers, which needs only a
# fixed number of counters per set instead of a sorted list of its elements.
POPULAR = 64
TIER_STEP = 4
TIERS = 12

# Returns the members whose ``id`` or ``element`` is in a materialized table of that one column.
PairFinder = Callable[[DataFrame], DataFrame]

JACCARD = "common / (size_1 + size_2 - common)"

_PAIR_COLUMNS = ("id_1", "id_2", "size_1", "size_2")
_DEFERRED_COUNT_COLUMNS = ("first_withholds", "cut", "withheld")


@dataclass(frozen=True)
class Threshold:
    """Minimum overlap and Jaccard similarity for a match. Both bounds apply and are inclusive.

    ``common`` may name a ``by`` column that holds the minimum overlap for each group.
    """

    common: int | str = 1
    jaccard: float = 0.0

    def __post_init__(self) -> None:
        if isinstance(self.common, int) and self.common < 1:
            raise ValueError(
                f"Sets must share at least 1 element to match, not {self.common}."
            )
        if not 0 <= self.jaccard <= 1:
            raise ValueError(
                f"A Jaccard similarity lies between 0 and 1, not at {self.jaccard}."
            )

    def met_by(
        self, common: str, size_1: str = "size_1", size_2: str = "size_2"
    ) -> str:
        """Build a SQL predicate: sets of these sizes can match with an overlap up to ``common``."""
        has_min_overlap = f"{common} >= {self.common}"
        if not self.jaccard:
            return has_min_overlap
        overlap = f"least({common}, {size_1}, {size_2})"
        return f"{has_min_overlap} AND {overlap} / ({size_1} + {size_2} - {overlap}) >= {self.jaccard}D"


@dataclass(frozen=True)
class SetIndex:
    """Index of set members, per-set summaries, and each popular element's ``tier`` and ``serial``.

    The sets are ``dense`` if popular elements generate more join rows than rare ones possibly
    could. Tiers from ``highest_cut`` up are always in the suffix, so lowering it drops pairs that
    share no rarer element.
    """

    members: DataFrame
    popular: DataFrame
    most_popular: int
    sets: DataFrame
    dense: bool
    by: Sequence[str] = ()
    highest_cut: int = TIERS + 1

    @classmethod
    def of(
        cls, members: DataFrame, by: Sequence[str] = (), among: DataFrame | None = None
    ) -> Self:
        """Index a members table. It is scanned several times, so it should be materialized.

        If the members are a subset of a larger table, pass it as ``among`` to count popularity there.
        """
        tier = f"least(1 + int(log({TIER_STEP}, count / {POPULAR})), {TIERS})"
        counts = (members if among is None else among).groupBy(*by, "element").count()
        tiered = counts.filter(f"count >= {POPULAR}").selectExpr("*", f"{tier} AS tier")
        tiered, (max_popularity, n_join_rows) = materialize_with_metric(
            tiered.withColumn("serial", monotonically_increasing_id()),
            "struct(coalesce(max(count), 0), coalesce(sum(pow(count, 2)), 0))",
        )
        popular = tiered.withColumnRenamed("count", "popularity")
        tier_counts = ", ".join(
            f"count_if(tier >= {min_tier})" for min_tier in range(1, TIERS + 1)
        )
        sets = summarize_sets(
            lookup(members, popular, [*by, "element"], "left"),
            f"array_remove(array({tier_counts}), 0L) AS from_tier",
            "max_by(bit, tier) AS top_bit",
            *digest_aggregates("element"),
            by=by,
        )
        sets, n_members = materialize_with_metric(sets, "coalesce(sum(size), 0)")
        return cls(
            members,
            popular,
            max_popularity,
            sets,
            n_join_rows > POPULAR * n_members,
            by,
        )

    def without_copies(self) -> tuple[DataFrame, Self]:
        """Deduplicate sets: return ``id, size, leader, copies`` per set and an index of leaders."""
        sets = materialize(with_representatives(self.sets, self.by))
        representatives = sets.select(*self.by, "id", "size", "leader", "copies")
        return representatives, replace(self, sets=sets.filter("id = leader"))

    def members_with(self, *columns: str) -> DataFrame:
        """Return the members of the indexed sets, joined with the given summary ``columns``."""
        join_keys = [*self.by, "id"]
        return lookup(self.members, self.sets.select(*join_keys, *columns), join_keys)

    def pairs(
        self,
        threshold: Threshold,
        sums: Mapping[str, str] | None = None,
        involving: DataFrame | None = None,
    ) -> DataFrame:
        """Return all matching pairs of sets as ``id_1 < id_2, size_1, size_2, common``.

        ``sums`` maps extra output columns to SQL expressions over ``value_1`` and ``value_2``,
        summed over the shared elements. ``involving`` is a table of distinct ``id`` values; if
        given, only pairs that include one of those sets are computed.
        """
        sum_exprs = prefix_exprs = {"common": "1", **(sums or {})}
        if self.dense:
            prefix_exprs = {
                name: runs.sum_over_shared_sql(expr) for name, expr in sum_exprs.items()
            }
            prefix_exprs["common"] = runs.N_SHARED
        prefix_totals = self._count_offered(
            self.meetings(threshold, involving), prefix_exprs
        )
        candidates = prefix_totals.filter(threshold.met_by("common + withheld"))
        return self._add_withheld(threshold, candidates, sum_exprs).filter(
            threshold.met_by("common")
        )

    def offered(self, threshold: Threshold, as_smaller: bool = False) -> DataFrame:
        """Return the members of each set's prefix, with their ``tier`` and the set's summary."""
        tiered = lookup(self.members, self.popular, [*self.by, "element"], "left")
        cutoffs = self._cuts(threshold, as_smaller)
        return lookup(tiered.fillna({"tier": 0}), cutoffs, [*self.by, "id"]).filter(
            "tier < cut"
        )

    def meetings(
        self, threshold: Threshold, involving: DataFrame | None = None
    ) -> DataFrame:
        """Return candidate (smaller, larger) set pairs, one row per shared prefix element or run."""
        element_key = [*self.by, "element"]
        smaller = self.offered(threshold, as_smaller=True)
        larger = self.offered(threshold)
        blocks = None
        if self.most_popular > tiles.BLOCK_ROWS:
            is_hot = f"popularity > {tiles.BLOCK_ROWS}"
            sizes = tiles.count_rows_per_side(
                smaller.filter(is_hot), larger.filter(is_hot), element_key
            )
            blocks = tiles.plan_blocks(sizes, element_key)
        filters = [
            threshold.met_by(bitmaps.INTERSECTION_UPPER_BOUND),
            "(size_1 < size_2 OR size_1 = size_2 AND id_1 < id_2)",
        ]
        if self.dense:
            smaller = runs.with_runs(smaller, self.by)
            larger = runs.with_runs(larger, self.by)
            filters += runs.build_run_filters(threshold.met_by)
        join_sides = [(smaller, larger)]
        if involving is not None:
            filter_to_ids = partial(lookup, table=involving, on="id", how="left_semi")
            others = lookup(smaller, involving, "id", "left_anti")
            join_sides = [
                (filter_to_ids(smaller), larger),
                (others, filter_to_ids(larger)),
            ]
        joined = union_all(
            tiles.tiled_join(*pair, element_key, blocks) for pair in join_sides
        )
        return joined.filter(" AND ".join(filters))

    def _cuts(self, threshold: Threshold, as_smaller: bool) -> DataFrame:
        """Return the sets large enough to match, with the ``cut`` tier where each suffix starts.

        The smaller set of a similar pair must share a larger fraction, so its suffix can be longer.
        """
        can_match = threshold.met_by("n", "size", "size" if as_smaller else "n")
        cutoff = (
            f"least(1 + size(filter(from_tier, n -> {can_match})), {self.highest_cut})"
        )
        return (
            self.sets.filter(f"size >= {threshold.common}")
            .selectExpr("*", f"{cutoff} AS cut")
            .selectExpr("*", "coalesce(try_element_at(from_tier, cut), 0) AS withheld")
        )

    def _count_offered(
        self, joined: DataFrame, sum_exprs: Mapping[str, str]
    ) -> DataFrame:
        """Aggregate each pair's prefix matches; ``withheld`` bounds the overlap not yet counted."""
        payload_cols = runs.RUN_COLUMNS if self.dense else self._values
        # A one-element suffix is the set's most popular element, which the other set may lack.
        withheld_1, withheld_2 = (
            f"if(withheld_{own} = 1 AND NOT {bitmaps.has_bit(f'top_bit_{own}', f'_{other}')},"
            f" 0, withheld_{own})"
            for own, other in ((1, 2), (2, 1))
        )
        # Every shared element not counted here is in the suffix of the set with the lower cutoff.
        return (
            joined.selectExpr(
                *self.by,
                *remap_suffixes(
                    ["id", "size", *payload_cols], (1, 2), (1, 2), "id_1 < id_2"
                ),
                "(cut_1 <= cut_2) = (id_1 < id_2) AS first_withholds",
                "least(cut_1, cut_2) AS cut",
                f"if(cut_1 <= cut_2, {withheld_1}, {withheld_2}) AS withheld",
            )
            .groupBy(*self.by, *_PAIR_COLUMNS, *_DEFERRED_COUNT_COLUMNS)
            .agg(
                *(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items())
            )
        )

    def _add_withheld(
        self, threshold: Threshold, candidates: DataFrame, sum_exprs: Mapping[str, str]
    ) -> DataFrame:
        """Add to each candidate's totals the suffix elements that the other set also contains."""
        element_key = [*self.by, "element"]
        sides = ("own", "other")
        popular_members = lookup(self.members, self.popular, element_key)
        cutoffs = self._cuts(threshold, as_smaller=True).filter("withheld > 0")
        suffix_members = lookup(popular_members, cutoffs, [*self.by, "id"]).filter(
            "tier >= cut"
        )

        probes = candidates.selectExpr(
            "*", *remap_suffixes(["id"], (1, 2), sides, "first_withholds")
        )
        probes = lookup(
            probes,
            add_column_suffix(suffix_members, "own", element_key),
            [*self.by, "id_own"],
            "left",
        )
        probes = lookup(
            probes,
            add_column_suffix(popular_members, "other", element_key),
            [*element_key, "id_other"],
            "left",
        )
        final_aggs = (
            F.expr(f"max({name}) + sum(if(tier_other >= cut, {expr}, 0)) AS {name}")
            for name, expr in sum_exprs.items()
        )
        return (
            probes.selectExpr(
                "*", *remap_suffixes(self._values, sides, (1, 2), "first_withholds")
            )
            .groupBy(*self.by, *_PAIR_COLUMNS, *_DEFERRED_COUNT_COLUMNS)
            .agg(*final_aggs)
            .drop(*_DEFERRED_COUNT_COLUMNS)
        )

    @property
    def _values(self) -> list[str]:
        return ["value"] if "value" in self.members.columns else []


def pairs_involving(
    members: DataFrame | PairFinder,
    ids: DataFrame,
    threshold: Threshold,
    holding: DataFrame | None = None,
) -> DataFrame:
    """Return the matching pairs that include one of ``ids``, a materialized, distinct table.

    A candidate must contain a prefix element of one of those sets and, under a Jaccard threshold,
    have a similar size. Only such sets are indexed. As long as there are few ids, the rest of
    ``members`` is not shuffled, and a ``PairFinder`` does not even need to scan it.

    If ``holding`` is given, both sets of a pair must contain one of its ``element`` values.
    """

    def find_members(keys: DataFrame) -> DataFrame:
        return (
            members(keys)
            if callable(members)
            else lookup(members, keys, keys.columns, "semi")
        )

    def find_members_by(column: str, source: DataFrame) -> DataFrame:
        return find_members(materialize(source.select(column).distinct()))

    query_members = materialize(find_members(ids.select("id")))
    prefixes = SetIndex.of(
        query_members, among=find_members_by("element", query_members)
    ).offered(threshold)
    candidates = find_members_by("element", prefixes)
    if holding is not None:
        eligible_ids = materialize(
            find_members_by("element", holding).select("id").distinct()
        )
        candidates = lookup(candidates, eligible_ids, "id", "left_semi")
    if threshold.jaccard:
        size_ranges = prefixes.groupBy("element").agg(F.min("size"), F.max("size"))
        candidates = materialize(
            lookup(candidates, size_ranges.toDF("element", "low", "high"), "element")
        )
        sizes = find_members_by("id", candidates).groupBy("id").count()
        size_filter = f"least(count / low, high / count) >= {threshold.jaccard}D"
        candidates = lookup(candidates, sizes, "id").filter(size_filter)
    candidate_members = materialize(find_members_by("id", candidates))
    return SetIndex.of(candidate_members).pairs(threshold, involving=ids)
