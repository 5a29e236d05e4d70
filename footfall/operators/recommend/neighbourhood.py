"""Predict ratings with neighbourhood-based collaborative filtering (Resnick et al., 1994).

The *subject* of a request is its user and the *target* its business; item-based
prediction swaps the two. Every rater of the target who has a rating in common with the
subject is a neighbour, and

    prediction = subject's mean + sum(weight * deviation) / sum(|weight|)

where the deviation is the neighbour's rating of the target minus their mean over the
co-rated items.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, struct

from footfall.functions import bitmaps
from footfall.operators.joins import (
    lookup,
    prefilter_by_keys,
    materialize_join_side,
    union_all,
)
from footfall.operators.overlap import SetIndex, Threshold
from footfall.operators.recommend.crowds import compute_popular_tallies
from footfall.operators.recommend.long_vectors import weights_in_slices
from footfall.operators.recommend.pearson import ROLES, build_rating_vectors, weights_of
from footfall.operators.recommend.short_vectors import (
    pack_vectors,
    compute_short_tallies,
)
from footfall.operators.recommend.votes import (
    REQUEST_KEY,
    WEIGHTED_DEVIATION,
    sum_tallies,
    votes_to_tallies,
)
from footfall.operators.sets import (
    symmetrize_pairs,
    join_pair_attributes,
    digest_aggregates,
    summarize_sets,
    with_representatives,
)
from footfall.operators.tiles import plan_blocks, tiled_join
from footfall.scratch import materialize, materialize_with_metric

# Predictions are clamped to this range.
LOWEST, HIGHEST = 0, 5

# A target is popular if joining its requests and raters yields more rows than this per input row.
POPULARITY_THRESHOLD = 32
# Two vectors that both exceed this length could overflow a tile, so they are weighted pairwise.
LONG = 4096
# The weight between two subjects who both have more ratings than this is computed only once.
# For other pairs, recomputing it per request is cheaper than sharing it across requests.
# Vectors with at most this many ratings are also packed into one row each.
PROLIFIC = 256
# Matrix multiplication needs extra jobs, which only pay off if they save more join rows than this.
FEW_ROWS = 500_000


@dataclass(frozen=True)
class NeighbourhoodModel:
    """Collaborative filtering model backed by materialized ratings with integer-encoded ids.

    Subjects with identical ratings are deduplicated to one code and vector, weighted by ``copies``.
    """

    kind: str
    subjects: DataFrame
    targets: DataFrame
    vectors: DataFrame
    summaries: DataFrame
    most_ratings: int
    packed: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, kind: str) -> Self:
        """Fit a model. ``kind`` is ``user`` for user-based or ``business`` for item-based."""
        matrix, id_encoding, element_encoding = build_rating_vectors(ratings, kind)
        agg_exprs = [
            "count(*) AS size",
            "avg(value) AS mean",
            *digest_aggregates("element, value"),
        ]
        profiles = materialize(matrix.groupBy("id").agg(*map(expr, agg_exprs)))
        representatives = materialize(
            with_representatives(profiles).select("id", "mean", "leader", "copies")
        )
        subjects = representatives.selectExpr("id AS key", "leader AS id", "mean")
        rater_counts = matrix.groupBy("element").agg(count("*").alias("raters"))
        targets = rater_counts.selectExpr("element AS key", "*")
        subjects = materialize(id_encoding.decode(subjects, "key"))
        targets = materialize(element_encoding.decode(targets, "key"))
        duplicates = materialize_join_side(
            representatives.filter("copies > 1").drop("mean")
        )
        deduplicated = lookup(matrix, duplicates, "id", "left").filter(
            "leader IS NULL OR leader = id"
        )
        vectors = materialize(deduplicated.drop("leader").fillna({"copies": 1}))
        summaries, max_size = materialize_with_metric(
            summarize_sets(vectors), "coalesce(max(size), 0)"
        )
        prolific_ids = materialize(summaries.filter(f"size > {PROLIFIC}").select("id"))
        packed = pack_vectors(lookup(vectors, prolific_ids, "id", "anti"))
        return cls(kind, subjects, targets, vectors, summaries, max_size, packed)

    def predict(
        self, requests: DataFrame, crowd: int = POPULARITY_THRESHOLD
    ) -> DataFrame:
        """Add a ``prediction`` to each request; null if its subject has no ratings."""
        pending = self._asked(requests)
        request_counts = pending.groupBy("element").agg(count("*").alias("askers"))
        enriched = lookup(
            lookup(pending, request_counts, "element"), self.summaries, "id"
        )
        is_popular = f"double(askers) * raters > {crowd} * (askers + raters)"
        is_short = f"size <= {LONG}"
        is_long = f"size > {LONG}"
        savings_exprs = (
            f"coalesce(sum(if(crowded AND {cond}, raters, 0D)), 0)"
            for cond in (is_short, is_long)
        )
        pending, (short_rows_saved, long_rows_saved) = materialize_with_metric(
            enriched.selectExpr("*", f"{is_popular} AND size <= raters AS crowded"),
            f"struct({', '.join(savings_exprs)})",
        )
        popular = pending.filter("crowded")
        tallies = []
        pairs = []
        if short_rows_saved > FEW_ROWS:
            tallies.append(
                compute_popular_tallies(
                    popular.filter(is_short), self.vectors, voters=self.vectors
                )
            )
            pending = pending.filter(f"NOT (crowded AND {is_short})")
        if long_rows_saved > FEW_ROWS:
            long_ids = materialize_join_side(
                self.summaries.filter(is_long).select("id")
            )
            short_vectors = lookup(self.vectors, long_ids, "id", "anti")
            tallies.append(
                compute_popular_tallies(
                    popular.filter(is_long), self.vectors, short_vectors
                )
            )
            pairs.append(self._neighbours(popular.filter(is_long), among=is_long))
            pending = pending.filter(f"NOT (crowded AND {is_long})")
        is_prolific = f"size > {PROLIFIC}"
        tallies.append(
            compute_short_tallies(pending.filter(f"NOT {is_prolific}"), self.packed)
        )
        if self.most_ratings > PROLIFIC:
            pairs.append(self._neighbours(pending.filter(is_prolific)))
            pairs.append(
                self._neighbours(
                    pending.filter(f"NOT {is_prolific}"), among=is_prolific
                )
            )
        if pairs:
            tallies.append(self._votes(materialize(union_all(pairs))))
        return self._answer(requests, union_all(tallies)).drop("n_neighbours")

    def predict_from_similar(
        self, requests: DataFrame, min_jaccard: float = 0.5
    ) -> DataFrame:
        """Add ``n_neighbours, prediction``, using only neighbours that reach ``min_jaccard``."""
        pairs = SetIndex.of(self.vectors).pairs(Threshold(jaccard=min_jaccard))
        similar_pairs = symmetrize_pairs(pairs).union(self.summaries.select("id", "id"))
        candidates = lookup(
            self._asked(requests).withColumnRenamed("id", "id_1"), similar_pairs, "id_1"
        )
        neighbour_ratings = (
            lookup(candidates, self.vectors, {"id_2": "id", "element": "element"})
            .selectExpr(
                "*", "value AS value_2", "copies - int(id_1 = id_2) AS copies_2"
            )
            .filter("copies_2 > 0")
        )
        neighbours = join_pair_attributes(
            materialize(neighbour_ratings), self.summaries
        )
        return self._answer(requests, self._votes(neighbours))

    def _coded(self, requests: DataFrame, how: str) -> DataFrame:
        """Nest each request in a ``request`` struct and join its subject and target codes."""
        subject_col, target_col = ROLES[self.kind]
        nested = requests.select(struct("*").alias("request"), subject_col, target_col)
        with_subjects = lookup(nested, self.subjects, {subject_col: "key"}, how)
        return lookup(with_subjects, self.targets, {target_col: "key"}, how)

    def _asked(self, requests: DataFrame) -> DataFrame:
        return (
            self._coded(requests, "inner").select("id", "element", "raters").distinct()
        )

    def _neighbours(
        self, encoded_requests: DataFrame, among: str = "true"
    ) -> DataFrame:
        """Pair each subject ``id_1`` with the raters ``id_2`` of its target that may overlap it.

        ``among`` is a SQL predicate that filters raters by their summary columns.
        """
        sizes = encoded_requests.selectExpr(
            "element", "askers AS rows_1", "raters AS rows_2"
        ).distinct()
        eligible_raters = self.summaries.filter(among)
        keys = (
            encoded_requests.select("element")
            if among == "true"
            else eligible_raters.select("id")
        )
        target_ratings = lookup(
            prefilter_by_keys(self.vectors, keys), sizes, "element", "semi"
        )
        raters = lookup(target_ratings, eligible_raters, "id")
        candidates = tiled_join(
            encoded_requests, raters, ["element"], plan_blocks(sizes, ["element"])
        )
        return candidates.filter(f"{bitmaps.INTERSECTION_BIT_COUNT} > 0")

    def _votes(self, neighbours: DataFrame) -> DataFrame:
        """Compute a partial tally for each neighbour of each request."""
        passthrough_cols = ["target", "rating", "n"]
        pairs = neighbours.withColumnsRenamed(
            dict(zip(["element", "value_2", "copies_2"], passthrough_cols))
        )
        is_expensive = f"size_1 > {PROLIFIC} AND size_2 > {PROLIFIC}"
        cheap_pairs = pairs.filter(f"NOT ({is_expensive})")
        weighted = weights_of(
            cheap_pairs, self._vectors_of(cheap_pairs), passthrough_cols
        )
        if self.most_ratings > PROLIFIC:
            join_rows_expr = "coalesce(sum(double(least(size_1, size_2))), 0)"
            pairs, n_join_rows = materialize_with_metric(
                pairs.filter(is_expensive), join_rows_expr
            )
            weight_fn = weights_in_slices if n_join_rows > FEW_ROWS else weights_of
            weights = weight_fn(
                pairs.dropDuplicates(["id_1", "id_2"]), self._vectors_of(pairs)
            )
            weighted = weighted.union(
                lookup(pairs, weights, ["id_1", "id_2"]).select(weighted.columns)
            )
        votes = weighted.selectExpr(
            "id_1 AS id",
            "target AS element",
            "weight",
            "n * (rating - mean_2) AS deviation",
            "n",
        )
        return votes_to_tallies(votes)

    def _vectors_of(self, pairs: DataFrame) -> DataFrame:
        return prefilter_by_keys(
            self.vectors, pairs.selectExpr("stack(2, id_1, id_2) AS id")
        )

    def _answer(self, requests: DataFrame, partial_tallies: DataFrame) -> DataFrame:
        tallies = sum_tallies(partial_tallies).withColumn(
            "shift", expr(WEIGHTED_DEVIATION)
        )
        clamped_expr = f"least(greatest(mean + shift, {LOWEST}), {HIGHEST})"
        return lookup(
            self._coded(requests, "left"), tallies, REQUEST_KEY, "left"
        ).selectExpr(
            "request.*",
            "coalesce(n_voters, 0) AS n_neighbours",
            f"if(shift IS NULL, mean, {clamped_expr}) AS prediction",
        )
