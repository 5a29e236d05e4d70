"""Near-duplicate detection with DartMinHash signatures, LSH banding and exact verification.

Each text is represented as a set of word shingles weighted by frequency. Two texts share an edge
if their signatures match in at least one band and their weighted Jaccard similarity meets the
threshold. A cluster is a connected component of the resulting graph.

The clusters match those of an all-pairs comparison within every bucket, but the pairs are not
enumerated. Exact duplicates are collapsed first. Each text is then compared with one pivot per
bucket, which merges a large group of near duplicates in linear time. An unmatched text stays in
its bucket only if enough of its shingles occur in another cluster, which prunes buckets caused by
shared boilerplate. Buckets that are still oversized are split on their rarest shingles. The
remaining entries are paired across clusters in a tiled join, where a shingle bitmap filter rejects
nearly all non-matching pairs before they leave the join.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    struct,
)

from footfall.llm.columns import fingerprint, map_texts
from footfall.llm.kernels.darts import JaccardScorer, Sketcher
from footfall.llm.open_buckets import (
    ActiveBuckets,
    OverlapProfiles,
    with_component,
    reach,
)
from footfall.llm.sieve import KeyFilter, lookup_texts
from footfall.operators.graph.components import connected_components
from footfall.operators.joins import (
    broadcast_if_small,
    lookup,
    materialize_join_side,
    union_all,
)
from footfall.scratch import materialize, materialize_with_metric

# Keep pruning buckets while there are more than this many candidate pairs per entry.
PAIRS_PER_ENTRY = 8

# Stop a pruning strategy once a round retains at least this fraction of the candidate pairs.
_TOO_LITTLE = 0.75
_KEEP_CONDITION = "class_size IS NULL OR text_kept AND id <=> class_id"


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. The default banding misses 1 in 20,000 pairs at similarity 0.8."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows_per_band: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")


def find_near_duplicate_clusters(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    likeness: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Assign every row to a cluster, returning its id and ``class_id, class_size, kept``.

    ``class_id`` is the smallest id in the cluster, and that row is marked ``kept``; it is null only
    if all ids in the cluster are null. Words are lowercased runs of letters and digits, or single
    characters in scripts without spaces. A text shorter than a shingle is treated as one shingle,
    and long texts are not truncated. A text without words matches only its exact duplicates, and
    null is treated as empty. Duplicate rows are all counted and get the same ``kept`` value. Empty
    input gives empty output. Other columns are ignored, regardless of their names.
    """
    sketches = _compute_sketches(docs, doc_id, text, likeness)
    clusters = broadcast_if_small(
        *_find_duplicate_clusters(sketches, docs, text, likeness)
    )
    return lookup(sketches, clusters, "fingerprint", "left").select(
        col("id").alias(doc_id),
        expr("if(class_size IS NULL, id, class_id) AS class_id"),
        expr("coalesce(class_size, 1) AS class_size"),
        expr(f"{_KEEP_CONDITION} AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    likeness: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicate_clusters` cluster, columns unchanged."""
    sketches = _compute_sketches(docs, doc_id, text, likeness)
    clusters, n_texts = _find_duplicate_clusters(sketches, docs, text, likeness)
    keyed_docs = docs.select(
        col(doc_id).alias("id"),
        fingerprint(text).alias("fingerprint"),
        struct("*").alias("row"),
    )
    flagged = KeyFilter.of(clusters.select("fingerprint")).mark(
        keyed_docs, "fingerprint"
    )
    candidates = flagged.filter("caught")
    unique_docs = flagged.filter("NOT caught")
    with_clusters = lookup(
        candidates, broadcast_if_small(clusters, n_texts), "fingerprint", "left"
    )
    representatives = with_clusters.filter(_KEEP_CONDITION).dropDuplicates(
        ["fingerprint"]
    )
    return unique_docs.select("row.*").union(representatives.select("row.*"))


def _compute_sketches(
    docs: DataFrame, doc_id: str, text: str, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``id, fingerprint, weight, buckets`` for every row."""
    sketcher_factory = partial(
        Sketcher, likeness.shingle_words, likeness.bands, likeness.rows_per_band
    )
    sketches = docs.select(
        col(doc_id).alias("id"),
        fingerprint(text).alias("fingerprint"),
        map_texts(
            sketcher_factory, "struct<weight: long, buckets: array<long>>", text
        ).alias("sketch"),
    )
    return materialize(sketches.select("id", "fingerprint", "sketch.*"))


def _find_duplicate_clusters(
    sketches: DataFrame, docs: DataFrame, text: str, likeness: SimilarityConfig
) -> tuple[DataFrame, int]:
    """Return the distinct texts that belong to multi-row clusters, and their count.

    The output columns are ``fingerprint, class_id, class_size, text_kept``.
    """
    vertices = materialize(
        sketches.groupBy("fingerprint", "weight", "buckets")
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        .withColumn("vertex", monotonically_increasing_id())
    )
    banded = vertices.selectExpr("vertex", "weight", "explode(buckets) AS bucket")
    # Pivot on the lowest-weight text: in a boilerplate bucket, it is the most similar to the rest.
    pivots = banded.groupBy("bucket").agg(
        expr("count(*) AS size"),
        expr("min_by(vertex, weight) AS pivot"),
        expr("min(weight) AS pivot_weight"),
    )
    pivots = materialize_join_side(pivots.filter("size > 1").drop("size"))
    entries, n_entries = materialize_with_metric(lookup(banded, pivots, "bucket"))
    candidates = lookup(
        vertices, broadcast_if_small(entries, n_entries), "vertex", "semi"
    )
    texts = lookup_texts(candidates.select("vertex", "fingerprint"), docs, text).drop(
        "fingerprint"
    )
    components = _EdgeBuilder(materialize(texts), likeness).link(entries, n_entries)

    members, n_texts = materialize_with_metric(
        lookup(vertices.drop("buckets"), components, "vertex", "left")
        .filter("component IS NOT NULL OR copies > 1")
        .withColumn("component", coalesce("component", "vertex"))
    )
    representative_expr = "min(struct(first_id IS NULL, first_id, fingerprint))"
    clusters = members.groupBy("component").agg(
        expr(f"{representative_expr}.first_id AS class_id"),
        expr(f"{representative_expr}.fingerprint AS kept_text"),
        F.sum("copies").alias("class_size"),
    )
    assignments = lookup(
        members, broadcast_if_small(clusters, n_texts), "component"
    ).selectExpr(
        "fingerprint", "class_id", "class_size", "fingerprint = kept_text AS text_kept"
    )
    return materialize(assignments), n_texts


class _EdgeBuilder:
    """Accumulates verified edges between ``vertex, text`` rows until no bucket can yield more."""

    def __init__(self, texts: DataFrame, likeness: SimilarityConfig) -> None:
        self._texts, self._likeness = texts, likeness
        self._links: list[DataFrame] = []
        self._n_links = 0
        self._components: DataFrame

    def link(self, entries: DataFrame, n_entries: int) -> DataFrame:
        """Return ``vertex, component`` for the texts that have at least one edge.

        ``entries`` has the columns ``bucket, vertex, weight, pivot, pivot_weight``.
        """
        threshold = self._likeness.threshold
        entries = entries.filter("vertex <> pivot").withColumn(
            "reach", reach("weight", threshold)
        )
        self._try_pivots(entries)
        band_buckets = ActiveBuckets.of(entries, n_entries, self._components)
        if not band_buckets.n_pairs:
            return self._components

        active_entries = broadcast_if_small(
            band_buckets.entries, band_buckets.n_entries
        )
        texts = with_component(
            lookup(self._texts, active_entries, "vertex", "semi"), self._components
        )
        profiles = OverlapProfiles.of(texts, self._likeness.shingle_words)
        entries = band_buckets.within_reach(profiles, threshold)
        band_buckets = self._after_more_pivots(
            ActiveBuckets.of(entries, band_buckets.n_entries, self._components)
        )
        split_buckets = self._split_up(band_buckets, profiles)
        if split_buckets.n_pairs:
            self._add_links(split_buckets.pairs(profiles, band_buckets, threshold))
        return self._components

    def _after_more_pivots(self, buckets: ActiveBuckets) -> ActiveBuckets:
        prev_n_pairs = float("inf")
        while (
            PAIRS_PER_ENTRY * buckets.n_entries
            < buckets.n_pairs
            < _TOO_LITTLE * prev_n_pairs
        ):
            entries = buckets.entries.filter("vertex <> pivot")
            prev_n_pairs = buckets.n_pairs
            self._try_pivots(entries.filter("component <> pivot_component"))
            buckets = ActiveBuckets.of(entries, buckets.n_entries, self._components)
        return buckets

    def _split_up(
        self, buckets: ActiveBuckets, profiles: OverlapProfiles
    ) -> ActiveBuckets:
        """Split oversized buckets while splitting is cheaper than comparing their pairs."""
        while PAIRS_PER_ENTRY * buckets.n_entries < buckets.n_pairs:
            entries = buckets.split(profiles, self._likeness.threshold)
            n_entries = entries.count()
            if PAIRS_PER_ENTRY * n_entries >= buckets.n_pairs:
                break
            split_buckets = ActiveBuckets.of(entries, n_entries, self._components)
            if split_buckets.n_pairs >= _TOO_LITTLE * buckets.n_pairs:
                break
            buckets = split_buckets
        return buckets

    def _try_pivots(self, entries: DataFrame) -> None:
        """Add edges from entries to matching pivots, filtering by weight before loading texts."""
        weight_ratio = least("weight", "pivot_weight") / greatest(
            "weight", "pivot_weight"
        )
        self._add_links(
            entries.filter(weight_ratio >= self._likeness.threshold).select(
                "vertex", "pivot"
            )
        )

    def _add_links(self, pairs: DataFrame) -> None:
        """Verify candidate vertex pairs and update the connected components."""
        edges, n_edges = materialize_with_metric(
            _verified(pairs, self._texts, self._likeness)
        )
        if n_edges or not self._links:
            self._links.append(edges)
            self._n_links += n_edges
            components = connected_components(union_all(self._links)).drop("size")
            self._components = broadcast_if_small(components, 2 * self._n_links)


def _verified(
    pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``src, dst`` for the vertex pairs whose full texts meet the similarity threshold.

    Only the second vertex of a pair (a pivot or an ``outsider``) may be a skewed join key.
    """
    pairs = pairs.toDF("src", "dst").repartition("src").distinct()
    text_pairs = pairs.join(
        texts.selectExpr("vertex AS src", "text AS src_text"), "src"
    )
    text_pairs = lookup(
        text_pairs, texts.selectExpr("vertex AS dst", "text AS dst_text"), "dst"
    )
    scorer_factory = partial(JaccardScorer, likeness.shingle_words)
    similarity = map_texts(scorer_factory, "double", "src_text", "dst_text")
    return text_pairs.filter(similarity >= likeness.threshold).select("src", "dst")
