"""NumPy and Arrow kernels that run inside Spark tasks on size-bounded subgraphs."""

import heapq
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.kernels.sparse import label_connected_components

Batches = Iterator[pa.RecordBatch]

# BFS sources are batched so that the number of sources times arcs stays below this limit.
_SEARCH_CELLS = 500_000
# Credits are computed on integer codes; raw IDs are held for only about this many edges at a time.
SPELLED_EDGES = 100_000
# Up to this many vertices times edges, a full recompute is as fast as an incremental update.
SMALL_PART = 20_000
# A task returns its remaining work once two subcomponents have more edges than this.
LARGE_PART = 1000

# Scores tie if equal when rounded to this many decimals. Keys are in units of the last decimal.
TIE_DECIMALS = 9
KEY_TYPE = pa.decimal128(38, 0)
ROUNDING = float(np.finfo(np.longdouble).eps)
# Fixed-point scale for high-precision recomputation, and the number of reliable decimals.
RECOMPUTE_SCALE = 10**60
_RECOMPUTE_DECIMALS = 30


def label_components(batches: Batches, max_edges: int) -> Batches:
    """Yield ``vertex, component, size`` within each chunk of about ``max_edges`` edges."""
    while chunk := _take_rows(batches, max_edges):
        vertices, src, dst = encode(pa.Table.from_batches(chunk))
        labels = label_connected_components(len(vertices), src, dst)
        columns = [vertices, vertices.take(labels), np.bincount(labels)[labels]]
        yield pa.record_batch(columns, ["vertex", "component", "size"])


def shortest_paths(batches: Batches) -> Batches:
    """Yield ``source, vertex, distance, paths`` from a component's flagged source vertices."""
    table = pa.Table.from_batches(batches)
    vertices, src, dst = encode(table)
    graph = Adjacency(len(vertices), src, dst)
    for sources in graph.in_batches(_get_source_vertices(table, src, dst)):
        distance, path_counts, _ = graph.search(sources)
        source_ids = vertices.take(np.repeat(sources, graph.n))
        target_ids = vertices.take(np.tile(np.arange(graph.n), len(sources)))
        yield pa.record_batch(
            [source_ids, target_ids, distance, path_counts],
            ["source", "vertex", "distance", "paths"],
        )


def edge_credits(batches: Batches) -> Batches:
    """Yield each edge's total ``credit`` and sum of ``squares`` over a component's flagged sources."""
    component, vertices, (src, dst), sources = _encode_component(iter(batches))
    pa.default_memory_pool().release_unused()
    credit = np.zeros(len(src))
    squares = np.zeros(len(src))
    for edges, flow in Adjacency(len(vertices), src, dst).flows(sources):
        np.add.at(credit, edges, flow)
        np.add.at(squares, edges, flow * flow)
    for start in range(0, len(src), SPELLED_EDGES):
        chunk = slice(start, start + SPELLED_EDGES)
        endpoints = [vertices.take(codes[chunk]) for codes in (src, dst)]
        columns = [
            pa.repeat(component, len(endpoints[0])),
            *endpoints,
            credit[chunk],
            squares[chunk],
        ]
        yield pa.record_batch(columns, ["component", "src", "dst", "credit", "squares"])


def removal_order(batches: Batches) -> Batches:
    """Remove the ``alive`` edges of a connected component one by one, most central first.

    Each removal reports its index (``turn``), the number of original edges ``cut`` if it causes
    a split, the degree sums of the two sides, and the least central removal so far.

    Stops early if the component splits into several large subcomponents. The edges within each
    remaining subcomponent are then emitted with a null ``turn`` and their own ``component`` ID.
    """
    table = pa.Table.from_batches(batches).sort_by(
        [("src", "ascending"), ("dst", "ascending")]
    )
    vertices, src, dst = encode(table)
    degree = np.zeros(len(vertices), np.int64)
    degree[src], degree[dst] = (
        table["degree_src"].to_numpy(),
        table["degree_dst"].to_numpy(),
    )
    heap: list[tuple] = []

    def enqueue(edges: np.ndarray, scores: np.ndarray) -> None:
        if len(edges):
            key, top_index = find_most_central_edge(src[edges], dst[edges], scores)
            heapq.heappush(heap, (-key, edges[top_index], top_index, edges, scores))

    active = np.flatnonzero(table["alive"].to_numpy())
    enqueue(active, Adjacency(len(vertices), src[active], dst[active]).betweenness())
    removals, bottlenecks = [], []
    while heap:
        priority, edge, top_index, edges, scores = heapq.heappop(heap)
        bottlenecks.append(max([*bottlenecks[-1:], (priority, edge)]))
        score = float(scores[0, top_index])
        remaining, scores = edges[edges != edge], _rescore(
            src[edges], dst[edges], scores, top_index
        )
        labels = label_connected_components(
            len(vertices), src[remaining], dst[remaining]
        )
        left = labels == labels[src[edge]]
        right = labels == labels[dst[edge]]
        if left[dst[edge]]:
            removals.append((edge, score, 0, 0, 0))
            enqueue(remaining, scores)
        else:
            cut_size = np.count_nonzero(left[src] & right[dst] | right[src] & left[dst])
            removals.append(
                (edge, score, cut_size, degree[left].sum(), degree[right].sum())
            )
            for side_mask in (left[src[remaining]], right[src[remaining]]):
                enqueue(remaining[side_mask], scores[:, side_mask])
            if sum(len(edges) > LARGE_PART for *_, edges, _ in heap) > 1:
                break

    def build_output(
        edges: np.ndarray, bottlenecks: list[tuple], **columns: np.ndarray
    ) -> pa.Table:
        priorities, bottleneck_edges = zip(*bottlenecks)
        input_columns = dict(zip(table.column_names, table.take(edges).columns))
        endpoints = {
            f"low_{end}": table[end].take(np.array(bottleneck_edges))
            for end in ("src", "dst")
        }
        return pa.table(
            input_columns
            | endpoints
            | {"low_priority": pa.array(priorities, KEY_TYPE)}
            | columns
        )

    removed, *values = map(np.array, zip(*removals))
    names = "betweenness", "cut", "volume_1", "volume_2"
    removal_columns = dict(zip(names, values), turn=np.arange(len(removed)))
    yield from build_output(removed, bottlenecks, **removal_columns).to_batches()
    if heap:
        active = np.setdiff1d(active, removed)
        labels = label_connected_components(len(vertices), src[active], dst[active])
        inner_edges = np.flatnonzero(labels[src] == labels[dst])
        state = {
            name: np.ma.masked_all(len(inner_edges), col.dtype)
            for name, col in removal_columns.items()
        }
        state.update(
            component=vertices.take(labels[src[inner_edges]]),
            alive=np.isin(inner_edges, active),
        )
        yield from build_output(
            inner_edges, bottlenecks[-1:] * len(inner_edges), **state
        ).to_batches()


def find_most_central_edge(
    src: np.ndarray, dst: np.ndarray, scores: np.ndarray
) -> tuple[int, int]:
    """Return the highest key in a connected component and the index of the first edge with it.

    ``scores`` holds each edge's betweenness and error bound. Candidates for the maximum whose
    key is ambiguous within that bound are recomputed at high precision.
    """
    score, error = scores * 10**TIE_DECIMALS
    keys = np.rint(score - error)
    upper_keys = np.rint(score + error)
    if len(
        ambiguous := np.flatnonzero((upper_keys >= keys.max()) & (keys < upper_keys))
    ):
        graph = Adjacency.of(src, dst)
        if len(ambiguous) == 1:
            totals = graph.recount(graph.smaller_side(ambiguous[0]))
        else:
            totals = graph.recount(np.ones(graph.n, np.int64)) // 2
        keys = np.array(list(map(int, keys)), object)
        keys[ambiguous] = list(map(tie_key, totals[ambiguous]))
    top_index = keys.argmax()
    return int(keys[top_index]), top_index


def tie_key(recounted: int) -> int:
    """Convert a recomputed fixed-point score to its comparison key, rounding half to even."""
    return round(
        round(Fraction(recounted, RECOMPUTE_SCALE), _RECOMPUTE_DECIMALS)
        * 10**TIE_DECIMALS
    )


class Adjacency:
    """Arcs sorted by tail vertex, for breadth-first search (BFS) from many sources at once.

    The state for source number ``s`` at vertex ``v`` is stored at flat index ``s * n + v``.
    """

    def __init__(self, n: int, src: np.ndarray, dst: np.ndarray):
        tails = np.concatenate([src, dst])
        order = tails.argsort(kind="stable")
        self.n, self.src, self.dst = n, src, dst
        self.head = np.concatenate([dst, src])[order]
        self.edge = order % len(src)
        self.degree = np.bincount(tails, minlength=n)
        self.end = self.degree.cumsum()

    @classmethod
    def of(cls, src: np.ndarray, dst: np.ndarray) -> "Adjacency":
        """Build the subgraph induced by these edges, reindexing its vertices from 0."""
        vertices, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
        return cls(len(vertices), *endpoints.reshape(2, -1))

    def in_batches(self, sources: np.ndarray) -> Iterator[np.ndarray]:
        batch_size = max(1, _SEARCH_CELLS // len(self.head))
        return (
            sources[start : start + batch_size]
            for start in range(0, len(sources), batch_size)
        )

    def search(
        self, sources: np.ndarray, kind: type = float
    ) -> tuple[np.ndarray, np.ndarray, list]:
        """Run BFS and return distances, path counts and the shortest-path arcs of each level."""
        frontier = np.arange(len(sources)) * self.n + sources
        distance = np.full(len(sources) * self.n, -1, np.int32)
        path_counts = np.zeros(len(distance), kind)
        last_writer = np.empty(len(distance), np.int64)
        distance[frontier], path_counts[frontier] = 0, 1
        levels = []
        while True:
            vertex = frontier % self.n
            degree = self.degree[vertex]
            end_offsets = degree.cumsum()
            arc = (self.end[vertex] - end_offsets).repeat(degree) + np.arange(
                end_offsets[-1]
            )
            child = (frontier - vertex).repeat(degree) + self.head[arc]
            unvisited = (distance[child] < 0).nonzero()[0]
            if not len(unvisited):
                return distance, path_counts, levels
            parent = frontier.repeat(degree)[unvisited]
            child = child[unvisited]
            levels.append((parent, child, self.edge[arc[unvisited]]))
            distance[child] = len(levels)
            np.add.at(path_counts, child, path_counts[parent])
            # Deduplicate the next frontier: of the arcs into a cell, exactly one write survives.
            last_writer[child] = unvisited
            frontier = child[last_writer[child] == unvisited]

    def flows(self, sources: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield edges and the credit that each individual source gives them (Brandes, 2001)."""
        for batch in self.in_batches(sources):
            _, path_counts, levels = self.search(batch)
            credit = np.ones(len(path_counts))
            for parent, child, edges in reversed(levels):
                flow = credit[child] * (path_counts[parent] / path_counts[child])
                np.add.at(credit, parent, flow)
                yield edges, flow

    def smaller_side(self, edge: int) -> np.ndarray:
        """Return a mask of the vertices closer to one endpoint of an edge, choosing the smaller set.

        Every shortest path through the edge has one endpoint in that set.
        """
        to_src, to_dst = self.search(np.array([self.src[edge], self.dst[edge]]))[
            0
        ].reshape(2, -1)
        return min(to_src < to_dst, to_dst < to_src, key=np.count_nonzero)

    def credit(
        self, source_weights: np.ndarray, target_weights: np.ndarray | int = 1
    ) -> np.ndarray:
        """Return each edge's share of all shortest paths, weighted by their source and target."""
        totals = np.zeros(len(self.src), np.longdouble)
        for pair_weights, path_counts, levels in self._loaded(
            source_weights, target_weights, np.longdouble
        ):
            totals += self._passed_back(
                pair_weights / np.maximum(path_counts, 1), path_counts, levels
            )
        return totals

    def error(self, credit: np.ndarray) -> np.ndarray:
        """Return an upper bound on the rounding error of a credit.

        All terms have the same sign, and each goes through at most ``n`` additions in each of
        two path counts, in the backward pass, and in the total.
        """
        return np.abs(credit) * (4 * self.n * ROUNDING)

    def recount(
        self, source_weights: np.ndarray, target_weights: np.ndarray | int = 1
    ) -> np.ndarray:
        """Recompute credit for integer weights as big integers scaled by ``RECOMPUTE_SCALE``."""
        totals = np.zeros(len(self.src), object)
        for pair_weights, path_counts, levels in self._loaded(
            source_weights, target_weights, object
        ):
            max_paths = path_counts.max()
            per_path = pair_weights * (RECOMPUTE_SCALE * max_paths // path_counts)
            totals += self._passed_back(per_path, path_counts, levels) // max_paths
        return totals

    def betweenness(self) -> np.ndarray:
        """Return two rows: each edge's betweenness and its error bound."""
        credit = self.credit(np.full(self.n, 0.5))
        return np.array([credit, self.error(credit)])

    def _loaded(
        self, source_weights: np.ndarray, target_weights: np.ndarray | int, kind: type
    ) -> Iterator[tuple]:
        for sources in self.in_batches(np.flatnonzero(source_weights)):
            pair_weights = np.outer(
                source_weights[sources], target_weights * np.ones(self.n, np.int64)
            )
            yield pair_weights.ravel().astype(kind), *self.search(sources, kind)[1:]

    def _passed_back(
        self, per_path: np.ndarray, path_counts: np.ndarray, levels: list
    ) -> np.ndarray:
        totals = np.zeros(len(self.src), per_path.dtype)
        for parent, child, edges in reversed(levels):
            child_credit = per_path[child]
            np.add.at(per_path, parent, child_credit)
            np.add.at(totals, edges, child_credit * path_counts[parent])
        return totals


def _rescore(
    src: np.ndarray, dst: np.ndarray, scores: np.ndarray, removed_index: int
) -> np.ndarray:
    """Return the betweenness and error bound of a component's other edges after removing one."""
    if len(src) == 1:
        return scores[:, :0]
    before = Adjacency.of(src, dst)
    keep_mask = np.arange(len(src)) != removed_index
    after = Adjacency(before.n, before.src[keep_mask], before.dst[keep_mask])
    if after.n * len(src) > SMALL_PART:
        # Rerun BFS from only one side of the edge; for a hub's spoke that is a single vertex.
        side = before.smaller_side(removed_index)
        if 3 * side.sum() < after.n:
            score, error = scores[:, keep_mask]
            old_credit = before.credit(side)[keep_mask]
            new_credit = after.credit(side)
            error = error + after.error(old_credit + new_credit) + 2 * ROUNDING * score
            return np.array([score - old_credit + new_credit, error])
    return after.betweenness()


def encode(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode edges, returning the sorted vertices and the ``src`` and ``dst`` codes."""
    endpoints = pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)
    vertices = endpoints.unique().sort()
    codes = pc.index_in(endpoints, vertices).to_numpy().astype(np.int64)
    return vertices, codes[: edges.num_rows], codes[edges.num_rows :]


def _encode_component(
    batches: Batches,
) -> tuple[pa.Scalar, pa.Array, np.ndarray, np.ndarray]:
    """Return a component's ID, its sorted vertices, and its dictionary-encoded edges and sources."""
    seen_ids, edge_codes, source_codes = [], [], []
    while chunk := _take_rows(batches, SPELLED_EDGES):
        table = pa.Table.from_batches(chunk)
        # unique() preserves first-seen order, so vertices from earlier chunks keep their codes.
        raw_ids = pa.chunked_array(table["src"].chunks + table["dst"].chunks)
        seen_ids = [pa.chunked_array(seen_ids + raw_ids.chunks).unique()]
        edge_codes.append(pc.index_in(raw_ids, seen_ids[0]).to_numpy().reshape(2, -1))
        source_codes.append(_get_source_vertices(table, *edge_codes[-1]))
    order = pc.sort_indices(seen_ids[0]).to_numpy()
    rank = order.argsort()
    sources = np.unique(rank[np.concatenate(source_codes)])
    return (
        table["component"][0],
        seen_ids[0].take(order),
        rank[np.hstack(edge_codes)],
        sources,
    )


def _get_source_vertices(
    edges: pa.Table, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    return np.union1d(
        src[edges["from_src"].to_numpy()], dst[edges["from_dst"].to_numpy()]
    )


def _take_rows(batches: Batches, n_rows: int) -> list[pa.RecordBatch]:
    chunk = []
    while n_rows > 0 and (batch := next(batches, None)) is not None:
        chunk.append(batch)
        n_rows -= batch.num_rows
    return chunk
