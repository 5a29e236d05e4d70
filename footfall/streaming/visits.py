"""Streaming jobs that process incoming visits.

Baskets are unbounded, so they are stored as table rows rather than in Spark's per-key state, with
one copy partitioned by user and one by business. Each micro-batch recomputes only the pairs or sets
affected by its new visits, and reads only the partitions that contain them.
Only a new visit can increase an overlap, so all other overlaps keep their stored values.
"""

from abc import abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, stack

from footfall.operators.itemsets.containment import (
    find_containing_baskets,
    with_set_key,
)
from footfall.operators.joins import lookup
from footfall.operators.overlap import JACCARD, SetIndex, Threshold, pairs_involving
from footfall.operators.sets import join_pair_attributes
from footfall.scratch import materialize
from footfall.sources.committed import KeyedTable
from footfall.sources.tables import SCHEMAS
from footfall.streaming.history import History, HashPartitionedKeyedTable
from footfall.streaming.job import StreamJob

_VISIT_KEYS = ["user_id", "business_id"]
_COUNT_COLUMNS = ["size_1", "size_2", "common"]
_SWAPPED_PAIR_COLUMNS = ["id_2", "id_1", "size_2", "size_1", "common"]


@dataclass(frozen=True)
class VisitBatch:
    """A micro-batch's deduplicated ``new`` visits and the ``histories`` of previous visits."""

    histories: dict[str, History]
    new: DataFrame
    version: int

    def known(self, keys: DataFrame) -> DataFrame:
        """Return previous visits for ``keys``, a materialized column of user or business IDs."""
        return self.histories[keys.columns[0]].having(keys, before=self.version)

    def touched(self, id_col: str) -> DataFrame:
        """Materialize the distinct user or business IDs that have a new visit."""
        return materialize(self.new.select(id_col).distinct())

    def gaining_pairs(
        self, id_col: str, element_col: str, threshold: Threshold
    ) -> DataFrame:
        """Return pairs that now meet ``threshold``, including all those whose overlap increased."""
        membership_exprs = f"{id_col} AS id", f"{element_col} AS element"
        new_memberships = self.new.selectExpr(*membership_exprs)
        if self.version == 0:
            return SetIndex.of(new_memberships).pairs(threshold)

        def find_memberships(keys: DataFrame) -> DataFrame:
            previous_visits = self.known(
                keys.withColumnsRenamed({"id": id_col, "element": element_col})
            )
            return previous_visits.selectExpr(*membership_exprs).union(
                lookup(new_memberships, keys, keys.columns, "semi")
            )

        return pairs_involving(
            find_memberships,
            self.touched(id_col).toDF("id"),
            threshold,
            holding=new_memberships,
        )


class VisitStream(StreamJob):
    """Stores deduplicated visits and passes each micro-batch's new visits to :meth:`update`."""

    looked_up_by = _VISIT_KEYS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._histories = {
            key: History(
                spark, f"{folder}/visits_by_{key}", SCHEMAS["interactions"], key
            )
            for key in self.looked_up_by
        }

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*_VISIT_KEYS).dropna()

    def apply(self, batch: DataFrame, version: int) -> None:
        self._require_commits(version, *self._histories.values())
        previous_visits = self._histories["user_id"].having(
            batch.select("user_id"), before=version
        )
        # Find duplicates with a semi-join first; a direct anti-join would shuffle previous visits.
        duplicates = previous_visits.join(batch, _VISIT_KEYS, "left_semi")
        new_visits = materialize(
            batch.distinct().join(duplicates, _VISIT_KEYS, "left_anti")
        )
        self.update(VisitBatch(self._histories, new_visits, version))
        for history in self._histories.values():
            history.commit(version, new_visits)

    @abstractmethod
    def update(self, batch: VisitBatch) -> None:
        """Commit the changes caused by the new visits."""

    def _require_commits(self, version: int, *tables: History) -> None:
        if any(table.next_version() < version for table in tables):
            raise RuntimeError(
                f"{self.folder} lacks earlier visits; start anew in another folder."
            )


class UserGraphStream(VisitStream):
    """Maintains edges between users with at least ``threshold`` businesses in common."""

    def __init__(self, spark: SparkSession, folder: str, threshold: int):
        super().__init__(spark, folder)
        self._threshold = Threshold(common=threshold)
        schema = "user_id_1 string, user_id_2 string, shared bigint"
        self._edges = KeyedTable(
            spark, f"{folder}/edges", schema, ["user_id_1", "user_id_2"]
        )

    def update(self, batch: VisitBatch) -> None:
        pairs = batch.gaining_pairs("user_id", "business_id", self._threshold)
        edges = pairs.select("id_1", "id_2", "common").toDF(*self._edges.keys, "shared")
        self._edges.commit(batch.version, edges)

    def result(self) -> DataFrame:
        return self._edges.read()


class SimilarBusinessesStream(VisitStream):
    """Maintains the pairs of businesses whose Jaccard similarity is at least ``threshold``.

    Each pair is stored with both set sizes and its overlap. A visit from a user who has not visited
    the other business only increases one size, so the pair is rescored or deleted without a search.
    Pairs are stored under both business IDs, so a batch reads only the pairs it affects.
    """

    def __init__(self, spark: SparkSession, folder: str, threshold: float = 0.5):
        super().__init__(spark, folder)
        self._threshold = Threshold(jaccard=threshold)
        schema = "id_1 string, id_2 string, size_1 bigint, size_2 bigint, common bigint"
        path = f"{folder}/pairs_by_business"
        self._pairs = HashPartitionedKeyedTable(
            spark, path, schema, key="id_1", keys=["id_1", "id_2"]
        )

    def update(self, batch: VisitBatch) -> None:
        self._require_commits(batch.version, self._pairs)
        matched_pairs = batch.gaining_pairs("business_id", "user_id", self._threshold)
        # Counts never decrease, so the maximum is the current value for a pair in both inputs.
        grouped = matched_pairs.unionByName(self._resized(batch)).groupBy(
            self._pairs.keys
        )
        updated_pairs = _symmetrize_pairs(
            materialize(
                grouped.agg(*(F.max(name).alias(name) for name in _COUNT_COLUMNS))
            )
        )
        is_similar = expr(self._threshold.met_by("common"))
        self._pairs.commit(
            batch.version,
            updated_pairs.filter(is_similar),
            deletes=updated_pairs.filter(~is_similar),
        )

    def result(self) -> DataFrame:
        output_exprs = (
            "id_1 AS business_id_1",
            "id_2 AS business_id_2",
            f"{JACCARD} AS similarity",
        )
        return self._pairs.read().filter("id_1 < id_2").selectExpr(*output_exprs)

    def _resized(self, batch: VisitBatch) -> DataFrame:
        """Return the stored pairs of businesses with new visitors, with their set sizes updated."""
        size_deltas = materialize(
            batch.new.groupBy(col("business_id").alias("id")).count()
        )
        stored_pairs = self._pairs.having(
            size_deltas.selectExpr("id AS id_1"), before=batch.version
        )
        pairs = join_pair_attributes(
            _symmetrize_pairs(stored_pairs).filter("id_1 < id_2"), size_deltas, "left"
        )
        size_exprs = (
            f"size_{side} + coalesce(count_{side}, 0) AS size_{side}" for side in (1, 2)
        )
        return pairs.selectExpr(*self._pairs.keys, *size_exprs, "common")


class WatchedSetStream(VisitStream):
    """Maintains the support of static ``set_id, business_ids`` itemsets found in any basket.

    Each distinct set is indexed by its rarest business, the one that appears in the fewest sets.
    A batch reads only the sets indexed by its users' businesses, and only the supports it updates.
    """

    looked_up_by = ["user_id"]

    def __init__(self, spark: SparkSession, folder: str, watched_sets: DataFrame):
        super().__init__(spark, folder)
        self._watched = with_set_key(watched_sets, "business_ids")
        schema = "set_key binary, size int, itemset array<string>, item string"
        self._sets = History(spark, f"{folder}/sets_by_business", schema, key="item")
        path = f"{folder}/supports_by_set"
        schema = "set_key binary, support bigint"
        self._supports = HashPartitionedKeyedTable(
            spark, path, schema, key="set_key", keys=["set_key"]
        )

    def update(self, batch: VisitBatch) -> None:
        self._require_commits(batch.version, self._supports)
        if batch.version == 0:
            self._sets.commit(0, _key_by_rarest_item(self._watched))
        previous_visits = batch.known(batch.touched("user_id"))
        visits = previous_visits.selectExpr(*_VISIT_KEYS, "false").union(
            batch.new.selectExpr(*_VISIT_KEYS, "true")
        )
        baskets = materialize(visits.toDF("basket", "item", "is_new"))
        candidate_sets = materialize(
            self._sets.having(baskets.select("item")).drop("item")
        )
        # A basket counts towards a set exactly once, in the batch that adds its last missing item.
        matches = find_containing_baskets(
            candidate_sets, baskets, "bool_or(is_new) AS just_now"
        )
        support_deltas = materialize(
            matches.filter("just_now").groupBy("set_key").count()
        )
        stored_supports = self._supports.having(
            support_deltas.select("set_key"), before=batch.version
        )
        updated_supports = lookup(
            support_deltas, stored_supports, "set_key", "left"
        ).selectExpr("set_key", "coalesce(support, 0) + count AS support")
        self._supports.commit(batch.version, updated_supports)

    def result(self) -> DataFrame:
        return lookup(self._watched, self._supports.read(), "set_key").select(
            "set_id", "support"
        )


def _key_by_rarest_item(sets: DataFrame) -> DataFrame:
    """Return the distinct non-empty keyed sets, each with its ``item`` found in the fewest sets."""
    distinct_sets = materialize(sets.select("set_key", "size", "itemset").distinct())
    items = distinct_sets.selectExpr("set_key", "explode(itemset) AS item")
    items_with_counts = lookup(items, items.groupBy("item").count(), "item")
    rarest_items = items_with_counts.groupBy("set_key").agg(
        expr("min(struct(count, item)).item AS item")
    )
    return materialize(lookup(distinct_sets, rarest_items, "set_key"))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each ``id_1, id_2, size_1, size_2, common`` row in both directions."""
    return pairs.select(
        stack(lit(2), *pairs.columns, *_SWAPPED_PAIR_COLUMNS).alias(*pairs.columns)
    )
