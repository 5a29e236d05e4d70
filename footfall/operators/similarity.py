"""Jaccard similarity between sets: intersection size divided by union size.

Searches run on one representative (``leader``) per group of identical sets, so a large
group of duplicates costs no more than the output rows it produces.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from footfall.functions import bitmaps
from footfall.functions.hashing import LinearHash, make_random_hash_family
from footfall.operators import minhash
from footfall.operators.codes import encode_members
from footfall.operators.cores import CoreIndex
from footfall.operators.joins import lookup, add_column_suffix
from footfall.operators.overlap import JACCARD, SetIndex, Threshold
from footfall.operators.ranking import top_per_group
from footfall.operators.sets import (
    symmetrize_pairs,
    join_pair_attributes,
    shared_elements,
    summarize_sets,
)
from footfall.operators.tiles import plan_blocks, tiled_join
from footfall.scratch import materialize

# Maximum MinHash bucket size for an all-pairs comparison.
CROWDED_BUCKET = 1024


def similar_pairs(members: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``id_1 < id_2, similarity`` for all pairs that meet ``threshold``. The result is exact."""
    classes, representatives = SetIndex.of(members).without_copies()
    return _expand_duplicates(
        _find_similar_pairs(representatives, Threshold(jaccard=threshold)), classes
    )


def similar_pairs_by_lsh(
    members: DataFrame,
    threshold: float = 0.5,
    family: Sequence[LinearHash] | None = None,
    rows: int = minhash.ROWS_PER_BAND,
) -> DataFrame:
    """Like :func:`similar_pairs`, but only pairs that share a MinHash band are compared.

    With the default 100 bands of 2 rows, a pair at 0.5 is missed with probability 1 in 3e12.

    A frequent element creates oversized buckets of otherwise unrelated sets. Those sets are
    joined only on elements rare enough to determine a match, and their bands are compared
    afterwards. This yields the same pairs without a cost quadratic in the bucket size.
    """
    classes, representatives = SetIndex.of(members).without_copies()
    family = family or make_random_hash_family()
    signatures = minhash.compute_signatures(
        minhash.with_hash_code(representatives.members_with()), family
    )
    criterion = Threshold(jaccard=threshold)
    small_buckets, large_buckets = minhash.LshBuckets.of(
        signatures, family, rows
    ).split(CROWDED_BUCKET)
    prefiltered = small_buckets.agreements(representatives.sets).filter(
        criterion.met_by(bitmaps.INTERSECTION_UPPER_BOUND)
    )
    candidates = prefiltered.select("id_1", "id_2")
    if large_buckets.largest > CROWDED_BUCKET:
        large_bucket_sets = materialize(
            lookup(representatives.sets, large_buckets.entries(), "id", "semi")
        )
        exact_pairs = replace(representatives, sets=large_bucket_sets).pairs(criterion)
        candidates = candidates.union(
            large_buckets.agreements_of(exact_pairs).select("id_1", "id_2")
        )
    matches = count_overlaps(candidates.distinct(), representatives).filter(
        criterion.met_by("common")
    )
    return _expand_duplicates(
        matches.selectExpr("id_1", "id_2", f"{JACCARD} AS similarity"), classes
    )


def count_overlaps(pairs: DataFrame, index: SetIndex) -> DataFrame:
    """Return ``id_1, id_2, size_1, size_2, common`` for overlapping ``pairs``, which must be distinct."""
    size_cols = ["size_1", "size_2"]
    shared = shared_elements(
        join_pair_attributes(pairs, index.sets), index.members, keep=size_cols
    )
    return shared.groupBy("id_1", "id_2", *size_cols).agg(count("*").alias("common"))


def with_jaccard(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``n_both, n_either, similarity`` to ``id_1, id_2``, treating unknown ids as empty sets."""
    enriched = materialize(join_pair_attributes(pairs, summarize_sets(members), "left"))
    nonempty_pairs = enriched.filter("size_1 > 0 AND size_2 > 0").dropDuplicates(
        ["id_1", "id_2"]
    )
    overlaps = shared_elements(nonempty_pairs, members).groupBy("id_1", "id_2").count()
    return (
        lookup(enriched, overlaps, ["id_1", "id_2"], "left")
        .fillna(0, ["size_1", "size_2", "count"])
        .selectExpr(
            *pairs.columns, "count AS n_both", "size_1 + size_2 - count AS n_either"
        )
        .selectExpr("*", "try_divide(n_both, n_either) AS similarity")
    )


def nearest_sets(members: DataFrame, k: int) -> DataFrame:
    """Return each set's ``k`` most similar overlapping sets as ``id, rank, neighbour, similarity``.

    Pairs that share two or more elements come from the overlap join. Among sets that
    share just one element with a set, the smallest are the most similar, so each element
    contributes only its ``k + 1`` smallest sets and the result is still exact.
    Among sets that share only very frequent elements, the best are selected per tile.
    """
    members, id_encoding, _ = encode_members(members)
    classes, representatives = SetIndex.of(members).without_copies()
    candidates = _single_overlaps(materialize(representatives.members_with("size")), k)
    if core_index := CoreIndex.of(representatives, Threshold(common=2), by_size=True):
        candidates = candidates.union(core_index.best_partners(str(k + 1)))
        overlap_pairs = core_index.listed_pairs()
    else:
        overlap_pairs = representatives.pairs(Threshold(common=2))
    overlap_pairs = symmetrize_pairs(overlap_pairs, JACCARD)
    self_pairs = classes.filter("id = leader").selectExpr(
        "id AS id_1", "id AS id_2", "1D AS similarity"
    )
    scored = candidates.union(overlap_pairs).union(self_pairs).groupBy("id_1", "id_2")
    scored = scored.agg(F.max("similarity").alias("similarity"))
    scored = top_per_group(scored, ["id_1"], [desc("similarity"), "id_2"], k + 1)

    # Ties go to the smaller id, so only the first k + 1 duplicates in a group can be selected.
    first_duplicates = top_per_group(classes, ["leader"], ["id"], k + 1)
    expanded = lookup(
        scored, first_duplicates.selectExpr("leader AS id_2", "id AS neighbour"), "id_2"
    )
    order = [desc("similarity"), "neighbour"]
    top_candidates = top_per_group(expanded, ["id_1"], order, k + 1).drop("rank")
    neighbours = lookup(classes, top_candidates, {"leader": "id_1"}).filter(
        "neighbour <> id"
    )
    top_k = top_per_group(neighbours, ["id"], order, k).select(
        "id", "rank", "neighbour", "similarity"
    )
    return id_encoding.decode(top_k, "id", "neighbour")


def suggest_similar_sets(members: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Find sets that lack an element but are similar to a set that contains it.

    Returns ``element, id, similarity, because_of``, where ``because_of`` is the most similar
    set containing the element. Duplicates have the same elements and never suggest each other.
    """
    classes, representatives = SetIndex.of(members).without_copies()
    similar = symmetrize_pairs(
        _find_similar_pairs(representatives, Threshold(jaccard=threshold)), "similarity"
    )
    candidates = lookup(similar, members, {"id_1": "id"})
    missing = lookup(
        candidates, members, {"id_2": "id", "element": "element"}, "left_anti"
    )
    best = top_per_group(missing, ["element", "id_2"], [desc("similarity"), "id_1"], 1)
    return lookup(best, classes, {"id_2": "leader"}).selectExpr(
        "element", "id", "similarity", "id_1 AS because_of"
    )


def _find_similar_pairs(index: SetIndex, threshold: Threshold) -> DataFrame:
    return index.pairs(threshold).selectExpr("id_1", "id_2", f"{JACCARD} AS similarity")


def _single_overlaps(members_with_size: DataFrame, k: int) -> DataFrame:
    """Pair each set with the smallest sets it overlaps, scored as if they shared one element."""
    smallest = materialize(
        top_per_group(members_with_size, ["element"], ["size", "id"], k + 1)
    )
    element_cutoffs = smallest.filter(f"rank = {k + 1}").selectExpr(
        "element", "size AS reach"
    )
    set_cutoffs = (
        lookup(members_with_size, element_cutoffs, "element")
        .groupBy("id")
        .agg(F.min("reach").alias("reach"))
    )
    probe_side = add_column_suffix(
        lookup(members_with_size, set_cutoffs, "id", "left"), 1, ["element"]
    )
    return (
        lookup(probe_side, add_column_suffix(smallest, 2, ["element"]), "element")
        .filter("reach_1 IS NULL OR size_2 <= reach_1")
        .selectExpr("id_1", "id_2", "1 / (size_1 + size_2 - 1) AS similarity")
    )


def _expand_duplicates(
    representative_pairs: DataFrame, classes: DataFrame
) -> DataFrame:
    """Expand pairs of representatives to all their duplicates, and add the pairs within each group."""
    cross_group = representative_pairs
    for side in (1, 2):
        id_mapping = classes.selectExpr(f"leader AS id_{side}", f"id AS copy_{side}")
        cross_group = lookup(cross_group, id_mapping, f"id_{side}")
    cross_group = cross_group.selectExpr(
        "least(copy_1, copy_2) AS id_1",
        "greatest(copy_1, copy_2) AS id_2",
        "similarity",
    )
    duplicates = classes.filter("copies > 1")
    sizes = duplicates.filter("id = leader").selectExpr(
        "leader", "copies AS rows_1", "copies AS rows_2"
    )
    within_group = tiled_join(
        duplicates, duplicates, ["leader"], plan_blocks(sizes, ["leader"])
    )
    return cross_group.union(
        within_group.filter("id_1 < id_2").selectExpr(
            "id_1", "id_2", "1D AS similarity"
        )
    )
