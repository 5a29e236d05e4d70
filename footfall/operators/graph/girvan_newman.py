"""Community detection by iteratively removing the most central edge (Newman and Girvan, 2004).

Removals in one connected component never affect another, so each component is processed in
its own task; if it splits into several large components, each gets a new task. A component too
large for a task loses one edge per distributed pass until its subcomponents fit, and each pass
rescores one of its biconnected blocks. This is exact but slow for a giant component, for which
:mod:`footfall.operators.graph.louvain` is the practical choice.

The global removal order is restored by sorting. A removal is blocked until its bottleneck, the
least central earlier removal in its component, is the most central edge of the graph. The
``trail`` column lists these bottlenecks, least central first, and sorts in removal order.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, lit

from footfall.operators.graph import kernels
from footfall.operators.graph.components import ComponentGraph, connected_components
from footfall.operators.graph.rescoring import (
    find_most_central_edges,
    update_betweenness,
)
from footfall.operators.graph.structure import (
    degrees,
    join_vertex_attributes,
    filter_edges,
)
from footfall.operators.joins import lookup, task_count, union_all
from footfall.operators.ranking import running_totals
from footfall.scratch import materialize, materialize_with_metric

# Up to this size, a single task rescores a component faster than a distributed pass would.
MAX_PIECE_EDGES = 50_000

# Which edges count as intra-community: those not yet removed, or all original ones.
# Each option maps to the removal log column that holds the number of excluded edges.
INNER_EDGES = {"surviving": "step", "original": "n_cut"}

_EXACT_DECIMAL_TYPE = "decimal(38, 0)"


@dataclass(frozen=True)
class RemovalLog:
    """All edges in removal order, from which any cut of the dendrogram can be derived.

    Betweenness is rounded to nine decimals, and ties go to the smallest ``(src, dst)``.
    """

    steps: DataFrame
    n_edges: int
    n_components: int
    squared_volumes: int

    @classmethod
    def of(cls, graph: ComponentGraph, max_piece_edges: int = MAX_PIECE_EDGES) -> Self:
        """Build the log by removing all edges of ``graph``."""
        total_exprs = {
            "step": "1L",
            "n_splits": "bigint(cut > 0)",
            "n_cut": "cut",
            "separated": f"2 * cast(volume_1 AS {_EXACT_DECIMAL_TYPE}) * volume_2",
        }
        steps = running_totals(
            _compute_removals(graph, max_piece_edges), ["trail", "turn"], total_exprs
        )
        initial_stats = (
            graph.edges.select("component", "n_edges")
            .distinct()
            .selectExpr(
                "sum(n_edges)",
                "count(*)",
                f"sum(4 * cast(n_edges AS {_EXACT_DECIMAL_TYPE}) * n_edges)",
            )
            .first()
        )
        steps = materialize(
            steps.select("src", "dst", "betweenness", "cut", *total_exprs)
        )
        return cls(steps, *(int(value or 0) for value in initial_stats))

    def entries(self, inner_edges: str = "surviving") -> DataFrame:
        """Return ``src, dst, step, betweenness, n_components``, plus ``modularity`` at each split."""
        return self.steps.selectExpr(
            "src",
            "dst",
            "step",
            "betweenness",
            f"{self.n_components} + n_splits AS n_components",
            f"if(cut > 0, double({self._merit(inner_edges)}) / {self._scale}D, NULL) AS modularity",
        )

    def best_communities(self, inner_edges: str = "surviving") -> DataFrame:
        """Return ``vertex, community, size, modularity`` at the best cut; ties go to the later one."""
        splits = self.steps.filter("cut > 0").selectExpr(
            f"{self._merit(inner_edges)} AS merit", "step"
        )
        best_split = splits.orderBy(desc("merit"), desc("step")).take(1)
        scaled_modularity, step = max(
            [(self._scale - self.squared_volumes, 0), *map(tuple, best_split)]
        )
        modularity = lit(int(scaled_modularity) / self._scale)
        return self.communities_after(step).withColumn("modularity", modularity)

    def communities_after(self, step: int) -> DataFrame:
        """Return ``vertex, community, size`` after removing the first ``step`` edges."""
        remaining_edges = filter_edges(self.steps, f"step > {step}")
        return connected_components(remaining_edges).withColumnRenamed(
            "component", "community"
        )

    @property
    def _scale(self) -> int:
        return max(1, 4 * self.n_edges**2)

    def _merit(self, inner_edges: str) -> str:
        """Return SQL for modularity scaled by ``4 m**2``, an integer so that ties are exact."""
        inner_count_sql = f"cast({self.n_edges} - {INNER_EDGES[inner_edges]} AS {_EXACT_DECIMAL_TYPE})"
        return f"({4 * self.n_edges} * {inner_count_sql} - {self.squared_volumes} + separated)"


def _compute_removals(graph: ComponentGraph, max_piece_edges: int) -> DataFrame:
    """Return one removal per edge. Components retain removed edges to compute cut sizes."""
    placeholder_sql = _bottleneck_sql(f"cast(0 AS {_EXACT_DECIMAL_TYPE})", "src", "dst")
    edges = join_vertex_attributes(
        graph.edges.drop("size"), degrees(graph.edges)
    ).selectExpr(
        "*", "true AS alive", f"slice(array({placeholder_sql}), 1, 0) AS trail"
    )
    largest_edge_count = graph.most_edges
    removal_dfs = []
    scores = None
    while True:
        small_components = edges.filter(f"n_edges BETWEEN 1 AND {max_piece_edges}")
        removal_dfs.append(_remove_in_tasks(small_components.drop("n_edges")))
        if largest_edge_count <= max_piece_edges:
            return union_all(removal_dfs)
        large_components = edges.filter(f"n_edges > {max_piece_edges}")
        scores = update_betweenness(large_components.filter("alive"), scores)
        removals, edges = _remove_edges(
            large_components, find_most_central_edges(scores)
        )
        removal_dfs = [materialize(union_all([*removal_dfs, removals]))]
        edge_counts = edges.groupBy("component").agg(count_if("alive").alias("n_edges"))
        edges, largest_edge_count = materialize_with_metric(
            lookup(edges, edge_counts, "component"), "coalesce(max(n_edges), 0)"
        )


def _remove_in_tasks(edges: DataFrame) -> DataFrame:
    """Process each component in one task, recursing on any unfinished subcomponents."""
    count_columns = ["turn", "cut", "volume_1", "volume_2"]
    bottleneck_columns = ["low_priority", "low_src", "low_dst"]
    schema = edges.selectExpr(
        "*",
        *(f"bigint(NULL) AS {name}" for name in count_columns),
        "double(NULL) AS betweenness",
        f"cast(NULL AS {_EXACT_DECIMAL_TYPE}) AS low_priority",
        "src AS low_src",
        "dst AS low_dst",
    ).schema
    results, n_pending = materialize_with_metric(
        edges.repartition(task_count(edges), "component")
        .groupBy("component")
        .applyInArrow(kernels.removal_order, schema)
        .withColumn(
            "trail", expr(_extend_trail_sql(_bottleneck_sql(*bottleneck_columns)))
        )
        .drop(*bottleneck_columns),
        "count_if(turn IS NULL)",
    )
    removals = results.filter("turn IS NOT NULL").select(
        "src", "dst", "trail", "betweenness", *count_columns
    )
    if not n_pending:
        return removals
    return removals.union(
        _remove_in_tasks(results.filter("turn IS NULL").select(edges.columns))
    )


def _remove_edges(edges: DataFrame, top: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove each component's ``top`` edge and return the removals and the remaining components."""
    top = top.selectExpr(
        "component",
        "betweenness",
        f"{_bottleneck_sql('-key', 'src', 'dst')} AS hold_up",
    )
    is_active = expr("alive AND NOT (src = hold_up.src AND dst = hold_up.dst)")
    updated = lookup(edges, materialize(top), "component").withColumns(
        {"alive": is_active, "trail": expr(_extend_trail_sql("hold_up"))}
    )

    subcomponents = connected_components(
        filter_edges(updated, "alive")
    ).withColumnRenamed("component", "part")
    endpoints = edges.selectExpr(
        "stack(2, src, degree_src, dst, degree_dst) AS (vertex, degree)"
    )
    vertices = endpoints.distinct().join(subcomponents, "vertex")
    volumes = vertices.groupBy("part").agg(F.sum("degree").alias("volume"))
    updated = materialize(
        join_vertex_attributes(updated, lookup(subcomponents, volumes, "part"))
    )

    removals = updated.groupBy(
        "hold_up.src", "hold_up.dst", "trail", "betweenness"
    ).agg(
        expr("0L AS turn"),
        expr("count_if(part_src <> part_dst) AS cut"),
        expr(
            "max(if(part_src <> part_dst, least(volume_src, volume_dst), 0)) AS volume_1"
        ),
        expr(
            "max(if(part_src <> part_dst, greatest(volume_src, volume_dst), 0)) AS volume_2"
        ),
    )
    remaining = updated.filter("part_src = part_dst").withColumn(
        "component", col("part_src")
    )
    return removals, remaining.select(*edges.drop("n_edges").columns)


def _bottleneck_sql(priority: str, src: str, dst: str) -> str:
    return f"named_struct('priority', {priority}, 'src', {src}, 'dst', {dst})"


def _extend_trail_sql(bottleneck: str) -> str:
    return (
        f"array_append(filter(trail, earlier -> earlier > {bottleneck}), {bottleneck})"
    )
