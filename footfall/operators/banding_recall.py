"""Measure the recall of MinHash banding on overlapping set pairs, without enumerating them all.

Nearly all overlapping pairs share a single element. Their similarity depends only on the set
sizes, so they are counted from a per-element histogram. Pairs that overlap or share a bucket
because of very frequent elements are counted within tiles, as if they shared nothing else. Only
pairs that share a rarer element or a small bucket are enumerated, to correct those counts.

Intermediate counts are of ordered pairs, to match the tile output.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from footfall.functions.hashing import LinearHash
from footfall.operators import minhash
from footfall.operators.codes import encode_members
from footfall.operators.cores import CoreIndex
from footfall.operators.joins import lookup, add_column_suffix, union_all
from footfall.operators.overlap import SetIndex, Threshold
from footfall.operators.sets import join_pair_attributes
from footfall.operators.similarity import count_overlaps
from footfall.scratch import materialize

# Maximum bucket size, in sets, for which pairs are enumerated.
LISTED_BUCKET = 256

# If either set is at least this large, one shared element gives a Jaccard similarity below 0.1.
_LARGE = 11
_HAS_COMMON_MARK = "coalesce(arrays_overlap(marks_1, marks_2), false)"


def recall_by_similarity_bin(
    members: DataFrame, family: Sequence[LinearHash]
) -> DataFrame:
    """Return ``tenth, n_pairs, n_caught, recall``; ``tenth`` is ``floor(10 * similarity)``."""
    members, _, _ = encode_members(members)
    _, deduped_index = SetIndex.of(members).without_copies()
    weights = deduped_index.sets.selectExpr("id", "copies AS weight")
    cooccurrences = _meetings(deduped_index.members_with("size", "copies"))
    multi_overlap_counts = _count_matches(
        deduped_index, 2, weights.withColumn("marks", expr("array(0L)"))
    )
    duplicate_pairs_sql = "weight * (weight - 1)"
    partial_counts = [
        weights.selectExpr("10", duplicate_pairs_sql, duplicate_pairs_sql),
        cooccurrences.selectExpr(_similarity_bin_sql("1"), "n", "0L"),
        # The histograms count a pair with several shared elements as that many single-element pairs.
        multi_overlap_counts.selectExpr("tenth", "pairs - meetings", "0L"),
        deduped_index.sets.selectExpr(
            "int(10 div (2 * size - 1))", "-size * copies * copies", "0L"
        ),
        _count_band_matches(deduped_index, weights, family).selectExpr(
            "tenth", "0L", "pairs"
        ),
    ]
    return (
        union_all(counts.toDF("tenth", "pairs", "caught") for counts in partial_counts)
        .groupBy("tenth")
        .agg(expr("sum(pairs) div 2 AS n_pairs"), expr("sum(caught) div 2 AS n_caught"))
        .filter("n_pairs > 0")
        .selectExpr("*", "n_caught / n_pairs AS recall")
    )


def _count_band_matches(
    index: SetIndex, weights: DataFrame, family: Sequence[LinearHash]
) -> DataFrame:
    """Count the overlapping pairs that collide in at least one band, by similarity bin."""
    signatures = minhash.compute_signatures(
        minhash.with_ordinal_code(index.members_with()), family
    )
    small_buckets, large_buckets = minhash.LshBuckets.of(
        signatures, family, minhash.ROWS_PER_BAND
    ).split(LISTED_BUCKET)
    candidates = small_buckets.agreements().select("id_1", "id_2").distinct()
    partial_counts = []
    if large_buckets.largest > LISTED_BUCKET:
        set_attributes = materialize(lookup(large_buckets.marks(), weights, "id"))
        large_bucket_index = replace(
            index, sets=materialize(lookup(index.sets, set_attributes, "id", "semi"))
        )
        partial_counts.append(_count_matches(large_bucket_index, 1, set_attributes))
        uncounted_pairs = join_pair_attributes(
            candidates, set_attributes, "left"
        ).filter(f"NOT {_HAS_COMMON_MARK}")
        candidates = uncounted_pairs.select(candidates.columns)
    weighted_pairs = join_pair_attributes(count_overlaps(candidates, index), weights)
    return union_all(
        [
            *partial_counts,
            _to_similarity_counts(weighted_pairs, "2 * weight_1 * weight_2"),
        ]
    )


def _count_matches(index: SetIndex, bound: int, set_attributes: DataFrame) -> DataFrame:
    """Count the pairs of distinct sets that share a mark and at least ``bound`` elements."""
    threshold = Threshold(common=bound)
    n = "2 * weight_1 * weight_2"
    cores = CoreIndex.of(index, threshold)
    pairs = cores.listed_pairs() if cores else index.pairs(threshold)
    pairs = join_pair_attributes(pairs, set_attributes).filter(_HAS_COMMON_MARK)
    if not cores:
        return _to_similarity_counts(pairs, n)

    pairs = join_pair_attributes(pairs, cores.sets.select("id", "core"), "left")
    core_overlap_sql = "bigint(array_size(array_intersect(core_1, core_2)))"
    pair_corrections = pairs.selectExpr(
        "size_1", "size_2", f"stack(2, {n}, common, -{n}, {core_overlap_sql})"
    )
    self_pair_corrections = lookup(cores.sets, set_attributes, "id").selectExpr(
        "size", "size", "-weight * weight", "size(core)"
    )
    corrections = pair_corrections.union(self_pair_corrections).toDF(
        "size_1", "size_2", "n", "common"
    )
    corrections = _to_similarity_counts(corrections.filter(f"common >= {bound}"), "n")
    return corrections.union(cores.similarity_counts(set_attributes))


def _to_similarity_counts(pairs: DataFrame, n: str) -> DataFrame:
    """Convert enumerated pairs to the output schema of :meth:`CoreIndex.similarity_counts`."""
    stack_args = f"{_similarity_bin_sql('common')}, {n}, 0L, {_similarity_bin_sql('1')}, 0L, {n} * common"
    return pairs.selectExpr(f"stack(2, {stack_args}) AS (tenth, pairs, meetings)")


def _similarity_bin_sql(common: str) -> str:
    return f"int(10 * {common} div (size_1 + size_2 - {common}))"


def _meetings(members: DataFrame) -> DataFrame:
    """Count co-occurring set pairs by size, including self-pairs (at most 66 rows per element)."""
    histogram = members.groupBy("element", expr(f"least(size, {_LARGE}) AS size")).agg(
        F.sum("copies").alias("n")
    )
    return (
        add_column_suffix(histogram, 1, keep=["element"])
        .join(add_column_suffix(histogram, 2, keep=["element"]), "element")
        .filter("size_1 <= size_2")
        .selectExpr("size_1", "size_2", "if(size_1 = size_2, 1, 2) * n_1 * n_2 AS n")
    )
