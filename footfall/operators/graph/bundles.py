"""A co-occurrence graph that keeps its dense subgraphs implicit, for metrics that count edges.

Edges formed by very frequent elements alone are *bundled*: their counts and spanning forests are
computed within the tiles that compare the sets' cores, so they are never enumerated as rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from footfall.operators.cores import CoreIndex
from footfall.operators.graph.components import connected_components
from footfall.operators.graph.structure import to_directed_edges, join_vertex_attributes
from footfall.operators.overlap import SetIndex, Threshold
from footfall.operators.sets import join_pair_attributes
from footfall.scratch import materialize


@dataclass(frozen=True)
class MultiThresholdGraph:
    """One graph per threshold. ``edges`` has the ``threshold, src, dst`` not implied by ``cores``."""

    edges: DataFrame
    cores: CoreIndex | None
    thresholds: Sequence[int]

    @classmethod
    def of(cls, members: DataFrame, thresholds: Sequence[int]) -> Self:
        """Connect sets that share at least ``threshold`` elements, using a single overlap join."""
        thresholds = sorted(set(thresholds))
        index = SetIndex.of(members)
        min_threshold = Threshold(common=thresholds[0])
        if cores := CoreIndex.of(index, min_threshold):
            pairs = join_pair_attributes(
                cores.listed_pairs(), cores.sets.select("id", "core"), "left"
            )
            core_overlap_sql = "coalesce(size(array_intersect(core_1, core_2)), 0)"
        else:
            pairs = index.pairs(min_threshold)
            core_overlap_sql = "0"
        edges = (
            pairs.selectExpr(
                "id_1 AS src", "id_2 AS dst", "common", f"{core_overlap_sql} AS bundled"
            )
            .withColumn("threshold", explode(lit(thresholds)))
            .filter("bundled < threshold AND threshold <= common")
        )
        return cls(
            materialize(edges.select("threshold", "src", "dst")), cores, thresholds
        )

    def inside(self, membership: DataFrame) -> Self:
        """Keep only intra-community edges, given a ``vertex, community`` table."""
        internal_edges = join_vertex_attributes(self.edges, membership).filter(
            "community_src = community_dst"
        )
        parts = membership.selectExpr("vertex AS id", "community AS part").dropna()
        cores = self.cores and self.cores.within(parts)
        return type(self)(
            internal_edges.select(self.edges.columns), cores, self.thresholds
        )

    def degrees(self) -> DataFrame:
        """Return ``threshold, vertex, degree`` for vertices with at least one edge."""
        partial_degrees = to_directed_edges(self.edges, "threshold").selectExpr(
            "threshold", "vertex", "1L AS degree"
        )
        if self.cores:
            partial_degrees = partial_degrees.union(self.cores.degrees(self.thresholds))
        return partial_degrees.groupBy("threshold", "vertex").agg(
            F.sum("degree").alias("degree")
        )

    def spanning_edges(self) -> DataFrame:
        """Return ``threshold, src, dst`` edges that preserve the graph's connected components."""
        if not self.cores:
            return self.edges
        return self.edges.union(
            self.cores.spanning_pairs(self.thresholds, connected_components)
        )
