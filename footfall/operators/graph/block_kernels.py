"""Executor kernels that split a size-checked subgraph into biconnected blocks and score them."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from footfall.operators.graph.kernels import (
    KEY_TYPE,
    RECOMPUTE_SCALE,
    Adjacency,
    encode,
    tie_key,
)

Batches = Iterator[pa.RecordBatch]


def plan_searches(batches: Batches) -> Batches:
    """Assign each edge of a subgraph to its ``block`` and select the source vertices to search from.

    Input edges carry the ``block_edges`` and endpoint weights from when they were last scored.
    A block that has lost no edges is flagged ``kept`` and reuses its scores: each vertex whose
    weight changed adds its credit, with the delta as its ``factor``. Other blocks are recomputed.
    """
    table = pa.Table.from_batches(batches)
    vertices, src, dst = encode(table)
    block, weights = biconnected_blocks(len(vertices), src, dst)
    block_edges = np.bincount(block)[block]
    is_unchanged = block_edges == table["block_edges"].to_numpy()
    prev_weights = np.array([table["weight_src"], table["weight_dst"]])
    factors = np.where(is_unchanged, weights - prev_weights, weights / 2) * (
        block_edges > 1
    )
    sources = np.unique((block * len(vertices) + np.array([src, dst]))[factors != 0])
    n_sources = np.bincount(sources // len(vertices), minlength=len(vertices))[block]
    yield from pa.table(
        {name: table[name] for name in table.column_names}
        | {
            "block": block,
            "block_edges": block_edges,
            "kept": is_unchanged,
            "n_sources": n_sources,
        }
        | dict(
            zip(
                ["weight_src", "weight_dst", "factor_src", "factor_dst"],
                [*weights, *factors],
            )
        )
    ).to_batches()


def block_credits(batches: Batches) -> Batches:
    """Yield edge credits from one partition of a block's sources: ``whole + fraction`` +/- ``error``."""
    table, graph, weights, factors = _load_block_partition(batches)
    credit = graph.credit(factors, weights)
    whole, fraction = np.divmod(credit, 1)
    credit_arrays = [
        whole.astype(np.int64),
        fraction.astype(float),
        graph.error(credit).astype(float),
    ]
    names = ["src", "dst", "whole", "fraction", "error"]
    yield from pa.table(
        [table["src"], table["dst"], *credit_arrays], names
    ).to_batches()


def recounted_credits(batches: Batches) -> Batches:
    """Recompute one partition's credit for ``unsure`` edges as ``times * numerator / denominator``."""
    table, graph, weights, factors = _load_block_partition(batches)
    unsure_indices = np.flatnonzero(table["unsure"])
    totals = graph.recount((2 * factors).astype(np.int64), weights)[unsure_indices]
    columns = {
        "times": [1] * len(unsure_indices),
        "numerator": list(map(str, totals)),
        "denominator": [str(2 * RECOMPUTE_SCALE)] * len(unsure_indices),
    }
    unsure_endpoints = {
        endpoint: table[endpoint].take(unsure_indices) for endpoint in ("src", "dst")
    }
    yield from pa.table(unsure_endpoints | columns).to_batches()


def recounted_key(batches: Batches) -> Batches:
    """Sum the fractional terms of one edge's score and yield ``src, dst, key``."""
    total = 0
    for batch in batches:
        for term in batch.to_pylist():
            fraction = Fraction(term["numerator"]) / Fraction(term["denominator"])
            total += int(term["times"] * fraction * RECOMPUTE_SCALE)
    yield batch.select(["src", "dst"])[:1].append_column(
        "key", pa.array([tie_key(total)], KEY_TYPE)
    )


def biconnected_blocks(
    n: int, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each edge's block and endpoint weights in a connected graph (Hopcroft and Tarjan, 1973).

    The weight of a vertex in a block is the number of vertices that reach the block through it.
    """
    graph = Adjacency(n, src, dst)
    neighbours = graph.head.tolist()
    offsets = [0, *graph.end.tolist()]
    parent, preorder, stack = [-1] * n, [], [(0, 0)]
    while stack:
        vertex, predecessor = stack.pop()
        if parent[vertex] < 0:
            parent[vertex] = predecessor
            preorder.append(vertex)
            stack += [
                (neighbour, vertex)
                for neighbour in neighbours[offsets[vertex] : offsets[vertex + 1]]
            ]
    discovery = np.argsort(preorder)
    low = np.minimum.reduceat(discovery[graph.head], offsets[:-1]).tolist()
    subtree_size = [1] * n
    for vertex in preorder[:0:-1]:
        low[parent[vertex]] = min(low[parent[vertex]], low[vertex])
        subtree_size[parent[vertex]] += subtree_size[vertex]

    # A block's id is the vertex that starts it, whose subtree has no back edge above its parent.
    starts_block = (np.array(low) >= discovery[parent]) & (discovery > 0)
    vertex_block = list(range(n))
    for vertex in preorder:
        vertex_block[vertex] = (
            vertex if starts_block[vertex] else vertex_block[parent[vertex]]
        )
    block = np.take(vertex_block, np.where(discovery[src] > discovery[dst], src, dst))
    attached_size = 1 + np.bincount(
        parent, starts_block * subtree_size, minlength=n
    ).astype(np.int64)
    endpoints = np.array([src, dst])
    return block, np.where(
        endpoints == np.take(parent, block),
        n - np.take(subtree_size, block),
        attached_size[endpoints],
    )


def _load_block_partition(
    batches: Batches,
) -> tuple[pa.Table, Adjacency, np.ndarray, np.ndarray]:
    """Return a block's rows, graph and vertex weights, and the factors of this task's sources."""
    table = pa.Table.from_batches(batches)
    vertices, src, dst = encode(table)
    weights = np.zeros(len(vertices), np.int64)
    factors = np.zeros(len(vertices))
    for endpoint, indices in (("src", src), ("dst", dst)):
        weights[indices], factors[indices] = (
            table[f"weight_{endpoint}"],
            table[f"factor_{endpoint}"],
        )
    in_partition = (
        np.cumsum(factors != 0) % table["shares"][0].as_py()
        == table["share"][0].as_py()
    )
    return table, Adjacency(len(vertices), src, dst), weights, factors * in_partition
