"""LSH buckets that may still contain near duplicates, and lossless filters for pruning them.

An *entry* is a text, or ``vertex``, in a bucket. Its ``reach`` is the maximum weight that a text
from another component can have and still match it in that bucket.

Shingles that occur in exactly the same texts are grouped into one *feature*. Features are ordered
rarest first. A pair is assigned to the bucket of its first shared feature, then to the sub-bucket
of its second, and so on. Skipped features cannot contribute to a text's overlap, so each text
enters only a few buckets (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). This splits the
oversized buckets formed by pages that share a template, without losing any edges.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    floor,
    inline_outer,
    lit,
    struct,
)

from footfall.llm.columns import map_texts
from footfall.llm.kernels.darts import ShingleExtractor
from footfall.operators.joins import broadcast_if_small, lookup, materialize_join_side
from footfall.operators.tiles import count_rows_per_side, tiled_join
from footfall.scratch import materialize_with_metric

# Buckets with more entries than this are oversized and worth splitting.
CROWDED = 16
# A join side with n entries is split into blocks of sqrt(n * TILE_ROWS) rows, which balances pairs
# per tile against row replication.
TILE_ROWS = 64

# Each shingle that a text may share toggles a bit in its bitmap. The Hamming distance between two
# bitmaps is at most the number of differing shingles, which gives an upper bound on the overlap of
# the texts (Sandes, Teodoro and Melo, 2020).
_BITMAP_WORD_INDICES = range(16)
_SHINGLE_BIT_SQL = f"if(pmod(shingle div 64, {len(_BITMAP_WORD_INDICES)}) = {{}}, shiftleft(1L, int(shingle & 63)), 0)"
_HAMMING_DISTANCE = " + ".join(
    f"bit_count(bitmap_1[{n}] ^ bitmap_2[{n}])" for n in _BITMAP_WORD_INDICES
)
_OVERLAP_UPPER_BOUND = f"((overlap_1 + overlap_2 - ({_HAMMING_DISTANCE})) div 2)"
# Appended to every text's features so that pairs with no further shared feature still get a bucket.
_SENTINEL_FEATURE = "named_struct('feature', 0L, 'times', 0L, 'onward', 0L)"
_BUCKET_COLUMNS = (
    "size",
    "lightest",
    "outsider",
    "pivot",
    "pivot_component",
    "pivot_weight",
)


def reach(overlap: str, threshold: float) -> Column:
    """Return the maximum weight of a matching text, given the available ``overlap``.

    At threshold t, a match requires an overlap of t / (1 + t) times the sum of both weights.
    """
    return floor(expr(overlap) * (1 + 1 / threshold) - col("weight") + 1e-6)


def with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add each vertex's ``component``; an isolated vertex is its own component."""
    joined = lookup(rows, components, "vertex", "left")
    return joined.withColumn("component", coalesce("component", "vertex"))


@dataclass(frozen=True)
class OverlapProfiles:
    """Each text's overlap with other components, as ``vertex, overlap, bitmap, features``.

    For each feature, ``times`` is the occurrence count of its shingles, and ``onward`` is the
    suffix sum of those counts starting at that feature.
    """

    table: DataFrame
    n_texts: int
    n_features: int

    @classmethod
    def of(cls, texts: DataFrame, shingle_words: int) -> Self:
        """Build profiles from ``vertex, component, text`` rows, omitting texts with no overlap."""
        extractor_factory = partial(ShingleExtractor, shingle_words)
        shingle_counts = map_texts(
            extractor_factory, "array<struct<shingle: long, times: long>>", "text"
        )
        shingles = texts.select("vertex", "component", inline_outer(shingle_counts))
        shingle_stats = shingles.groupBy("shingle").agg(
            expr("min(component) < max(component) AS wide"),
            expr("count(*) AS holders"),
            expr("bit_xor(xxhash64(vertex)) AS feature"),
        )
        shared_shingles = materialize_join_side(
            shingle_stats.filter("wide").drop("wide")
        )

        bitmap_words = (
            expr(f"bit_xor({_SHINGLE_BIT_SQL.format(n)}) AS word_{n}")
            for n in _BITMAP_WORD_INDICES
        )
        frequency_window = Window.partitionBy("vertex").orderBy(
            desc("holders"), "feature"
        )
        profiles = (
            lookup(shingles, shared_shingles, "shingle")
            .groupBy("vertex", "holders", "feature")
            .agg(F.sum("times").alias("times"), *bitmap_words)
            .withColumn("onward", F.sum("times").over(frequency_window))
            .groupBy("vertex")
            .agg(
                F.sum("times").alias("overlap"),
                array(*(bit_xor(f"word_{n}") for n in _BITMAP_WORD_INDICES)).alias(
                    "bitmap"
                ),
                collect_list(struct("feature", "times", "onward")).alias("features"),
            )
        )
        counts_expr = "struct(count(*), coalesce(sum(size(features)), 0))"
        materialized, (n_texts, n_features) = materialize_with_metric(
            profiles, counts_expr
        )
        return cls(materialized, n_texts, n_features)

    def attach(self, entries: DataFrame, *columns: str) -> DataFrame:
        """Join the given profile columns to ``entries``, dropping entries without a profile."""
        column_sizes = {
            "overlap": self.n_texts,
            "bitmap": self.n_texts * len(_BITMAP_WORD_INDICES),
        }
        estimated_size = sum(
            column_sizes.get(name, self.n_features) for name in columns
        )
        profiles = broadcast_if_small(
            self.table.select("vertex", *columns), estimated_size
        )
        return lookup(entries, profiles, "vertex")


@dataclass(frozen=True)
class ActiveBuckets:
    """Materialized entries that may yield a new edge, their count, and a bound on candidate pairs.

    Each entry carries its bucket's next ``pivot``. It is flagged as an ``outsider`` unless it is in
    the bucket's median component, which is the majority component if there is one. Every candidate
    pair includes at least one ``outsider``.
    """

    entries: DataFrame
    n_entries: int
    n_pairs: float

    @classmethod
    def of(cls, entries: DataFrame, n_entries: int, components: DataFrame) -> Self:
        """Build from at most ``n_entries`` rows of ``bucket, vertex, weight, reach``."""
        entries = with_component(
            entries.drop("component", *_BUCKET_COLUMNS), components
        )
        bucket_stats = entries.groupBy("bucket").agg(
            expr("count(*) AS size"),
            expr("min(component) < max(component) AS mixed"),
            expr("approx_percentile(component, 0.5, 100) AS median"),
            expr("min(weight) AS lightest"),
            expr("max(reach) AS furthest"),
            expr("max(struct(reach / weight, vertex, component, weight)) AS best"),
        )
        active_entries = (
            lookup(
                entries,
                broadcast_if_small(bucket_stats.filter("mixed"), n_entries),
                "bucket",
            )
            .filter("lightest <= reach AND weight <= furthest")
            .selectExpr(
                *entries.columns,
                "size",
                "lightest",
                "component <> median AS outsider",
                "best.vertex AS pivot",
                "best.component AS pivot_component",
                "best.weight AS pivot_weight",
            )
        )
        counts_expr = (
            "struct(count(*), coalesce(sum(if(outsider, double(size), 0)), 0))"
        )
        materialized, (n_entries, n_pairs) = materialize_with_metric(
            active_entries, counts_expr
        )
        return cls(materialized, n_entries, n_pairs)

    def within_reach(self, profiles: OverlapProfiles, threshold: float) -> DataFrame:
        """Prune entries and tighten ``reach`` using only the shingles shared with other components.

        Initializes ``matched`` to 0 and ``ahead``, the remaining overlap, to the full overlap.
        """
        return (
            profiles.attach(self.entries, "overlap")
            .filter(col("overlap") / col("weight") >= threshold)
            .withColumns(
                {"reach": reach("overlap", threshold), "matched": lit(0).cast("long")}
            )
            .withColumnRenamed("overlap", "ahead")
        )

    def split(self, profiles: OverlapProfiles, threshold: float) -> DataFrame:
        """Return the entries after splitting each oversized bucket by its next shared feature.

        Oversized buckets from all bands are merged first, since they mostly contain the same texts.
        """
        parents = (
            self.entries.filter(f"size > {CROWDED}")
            .withColumn("bucket", expr("if(matched = 0, 0, bucket)"))
            .groupBy("bucket", "vertex", "weight", "matched", "ahead")
            .agg(F.min("lightest").alias("lightest"))
        )
        children = (
            profiles.attach(parents, "features")
            .selectExpr(
                *parents.columns, f"inline(array_append(features, {_SENTINEL_FEATURE}))"
            )
            .filter(f"onward <= ahead AND (matched + onward) / weight >= {threshold}D")
            .withColumn("reach", reach("matched + onward", threshold))
            .filter("lightest <= reach")
            .selectExpr(
                "xxhash64(bucket, feature) AS bucket",
                "vertex",
                "weight",
                "reach",
                "matched + times AS matched",
                "onward - times AS ahead",
            )
        )
        return children.union(
            self.entries.filter(f"size <= {CROWDED}").select(children.columns)
        )

    def pairs(
        self, profiles: OverlapProfiles, bands: Self, threshold: float
    ) -> DataFrame:
        """Return candidate pairs that pass the bitmap filter and share a bucket in ``bands``."""
        bands_by_vertex = bands.entries.groupBy("vertex").agg(
            collect_list("bucket").alias("bands")
        )
        candidates = profiles.attach(self.entries, "overlap", "bitmap")
        candidates = lookup(
            candidates, broadcast_if_small(bands_by_vertex, bands.n_entries), "vertex"
        )
        candidates = candidates.withColumnRenamed("vertex", "id")

        side_counts = count_rows_per_side(
            self.entries, self.entries.filter("outsider"), ["bucket"]
        )
        block_exprs = (
            f"ceil(sqrt(rows_{side} / {TILE_ROWS})) AS blocks_{side}" for side in (1, 2)
        )
        block_counts = materialize_join_side(
            side_counts.filter(f"rows_1 > {TILE_ROWS}").selectExpr(
                "bucket", *block_exprs
            )
        )
        return (
            tiled_join(
                candidates, candidates.filter("outsider"), ["bucket"], block_counts
            )
            .filter("component_1 <> component_2 AND (NOT outsider_1 OR id_1 < id_2)")
            .filter("weight_1 <= reach_2 AND weight_2 <= reach_1")
            .filter(
                f"{_OVERLAP_UPPER_BOUND} * (1 + 1 / {threshold}D) + 1e-6 >= weight_1 + weight_2"
            )
            .filter("arrays_overlap(bands_1, bands_2)")
            .select("id_1", "id_2")
        )
