"""Shortest-path distances and path counts.

A component that fits in a single task is replicated across as many tasks as its sources
require. Larger components use a join-based breadth-first search (BFS), one level at a time,
over directed edges that are partitioned once.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from footfall.operators.cores import CoreIndex
from footfall.operators.graph import kernels
from footfall.operators.graph.bundles import MultiThresholdGraph
from footfall.operators.graph.components import MAX_TASK_EDGES, ComponentGraph
from footfall.operators.graph.structure import to_directed_edges, degrees
from footfall.operators.joins import broadcast_if_small, lookup, task_count, union_all
from footfall.scratch import materialize, materialize_with_metric

# To amortize the shuffle cost, each component replica gets at least MIN_TASK_SOURCES sources,
# and enough for sources * edges to reach TASK_WORK. Replicas are capped at the task count.
TASK_WORK = 1_000_000
MIN_TASK_SOURCES = 4
# To limit skew, a hub's outgoing edges are salted into slices of about this many edges.
SLICE_ARCS = 10_000

# Joins each row of a DataFrame with the outgoing edges of its ``vertex``.
StepFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Sources:
    """A deterministic pseudo-random sample of about ``stop - start`` vertices per component.

    Each vertex is hashed to a position between 0 and its component's size, and is selected
    if that position is in ``[start, stop)``. The default selects all vertices.
    """

    start: float = 0
    stop: float = math.inf

    def includes(self, vertex: str) -> str:
        """Return a SQL predicate for sample membership. Requires the component ``size`` column."""
        position = f"pmod(xxhash64({vertex}), {2**40}) / {2**40} * size"
        return f"{position} >= {self.start} AND {position} < double('{self.stop}')"

    def batches(self, size: int, max_component_size: int) -> Iterator["Sources"]:
        """Split the sample into batches of about ``size`` vertices per component."""
        start = self.start
        while start < min(self.stop, max_component_size):
            yield Sources(start, min(start + size, self.stop))
            start += size

    def expected_count(self) -> str:
        """Return SQL for the expected sample size. Requires the component ``size`` column."""
        return f"(least(size, double('{self.stop}')) - {self.start})"


def all_shortest_paths(
    graph: ComponentGraph, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Return ``source, vertex, distance, paths`` for all ordered pairs of connected vertices."""
    columns = [
        "src AS source",
        "src AS vertex",
        "int(NULL) AS distance",
        "double(NULL) AS paths",
    ]
    small_components = graph.edges.filter(f"n_edges <= {max_task_edges}")
    paths = search_in_tasks(
        small_components, Sources(), kernels.shortest_paths, columns
    )
    if graph.most_edges > max_task_edges:
        large_components = graph.edges.filter(f"n_edges > {max_task_edges}")
        paths = paths.unionByName(
            shortest_paths_from(large_components, degrees(large_components))
        )
    return paths


def shortest_paths_from(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``source, vertex, distance, paths`` from each distinct ``vertex`` in ``sources``."""
    with stepping(edges) as step:
        return _with_distances(search_by_joins(step, sources))


def shortest_paths_from_hub(members: DataFrame, threshold: int) -> DataFrame:
    """Find shortest paths in the graph of sets that share at least ``threshold`` elements.

    The source is the highest-degree vertex, with ties broken by smallest id. Edges induced by
    high-frequency elements alone are traversed within tiles rather than materialized.
    """
    graph = MultiThresholdGraph.of(members, [threshold])
    hub = graph.degrees().orderBy(desc("degree"), "vertex").limit(1)
    with stepping(graph.edges) as edge_step:
        step = (
            _make_step_with_cores(edge_step, graph.cores) if graph.cores else edge_step
        )
        return _with_distances(search_by_joins(step, hub))


@contextmanager
def stepping(edges: DataFrame, *columns: str) -> Iterator[StepFunction]:
    """Yield a step function over directed edges partitioned and sorted once to avoid reshuffling.

    Each step adds ``neighbour`` and ``columns``. The directed edges are cached until the context
    exits. ``edges`` should be materialized, as lost cache partitions are recomputed from it.
    """
    hubs = degrees(edges).selectExpr("vertex", f"ceil(degree / {SLICE_ARCS}) AS slices")
    hubs, n_hubs = materialize_with_metric(hubs.filter("slices > 1"))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        if not n_hubs:
            return df
        with_slices = lookup(df, broadcast_if_small(hubs, n_hubs), "vertex", "left")
        return with_slices.fillna({"slices": 1}).selectExpr(
            *df.columns, f"{salt_expr} AS slice"
        )

    def step(df: DataFrame) -> DataFrame:
        return (
            add_salt(df, "explode(sequence(0, slices - 1))")
            .join(out_edges, keys)
            .drop("slice")
        )

    keys = ["vertex", "slice"] if n_hubs else ["vertex"]
    out_edges = add_salt(
        to_directed_edges(edges, *columns), "pmod(xxhash64(neighbour), slices)"
    )
    out_edges = (
        out_edges.repartition(task_count(edges), *keys)
        .sortWithinPartitions(*keys)
        .persist()
    )
    try:
        # The planner only sees a cached DataFrame's partitioning once the cache is populated.
        out_edges.count()
        yield step
    finally:
        out_edges.unpersist()


def search_by_joins(step: StepFunction, sources: DataFrame) -> list[DataFrame]:
    """Run a join-based BFS and return materialized ``source, vertex, paths`` for each level."""
    levels = [
        materialize(sources.selectExpr("vertex AS source", "vertex", "1D AS paths"))
    ]
    while True:
        reached = step(levels[-1]).select("source", "neighbour", "paths")
        # In an undirected graph, a step can only revisit vertices from the last two levels.
        visited = union_all(levels[-2:]).selectExpr(
            "source", "vertex", "double(NULL) AS paths"
        )
        frontier, frontier_size = materialize_with_metric(
            visited.union(reached)
            .groupBy("source", "vertex")
            .agg(expr("if(count(paths) = count(*), sum(paths), NULL) AS paths"))
            .filter("paths IS NOT NULL")
        )
        if not frontier_size:
            return levels
        levels.append(frontier)


def search_in_tasks(
    edges: DataFrame, sources: Sources, kernel: Callable, columns: list[str]
) -> DataFrame:
    """Run ``kernel`` on replicas of each component, each with its subset of sources flagged.

    ``columns`` are SQL expressions that define the kernel's output schema.
    """
    sources_per_task = f"greatest({MIN_TASK_SOURCES}, {TASK_WORK} / n_edges)"
    n_tasks = task_count(edges)
    n_replicas = f"greatest(1, least({n_tasks}, ceil({sources.expected_count()} / {sources_per_task})))"
    source_flags = (
        f"{sources.includes(endpoint)} AND pmod(hash({endpoint}), {n_replicas}) = share AS from_{endpoint}"
        for endpoint in ("src", "dst")
    )
    return (
        edges.selectExpr("*", f"explode(sequence(0, {n_replicas} - 1)) AS share")
        .selectExpr("component", "share", "src", "dst", *source_flags)
        .repartition(n_tasks, "component", "share")
        .groupBy("component", "share")
        .applyInArrow(kernel, edges.selectExpr(*columns).schema)
    )


def _make_step_with_cores(edge_step: StepFunction, cores: CoreIndex) -> StepFunction:
    """Build a stateful step function that also expands each frontier to unvisited cores.

    The returned function is only valid for one search from a single source.
    """
    unvisited = cores.sets.select("id")
    n_unvisited = unvisited.count()

    def step(frontier: DataFrame) -> DataFrame:
        nonlocal unvisited, n_unvisited
        reached, n_before = (
            edge_step(frontier).select("source", "neighbour", "paths"),
            n_unvisited,
        )
        senders = frontier.selectExpr("vertex AS id", "paths AS value")
        unvisited, n_unvisited = materialize_with_metric(
            lookup(unvisited, senders, "id", "anti")
        )
        if n_unvisited in (0, n_before):
            return reached
        source = frontier.agg(F.min("source")).scalar()
        return reached.union(
            cores.received(senders, unvisited).select(source, "id", "value")
        )

    return step


def _with_distances(levels: list[DataFrame]) -> DataFrame:
    return union_all(
        level.selectExpr("source", "vertex", f"{distance} AS distance", "paths")
        for distance, level in enumerate(levels)
    )
