from itertools import pairwise

import pyarrow as pa

from footfall.operators.graph import kernels
from tests.helpers import collect_rows


def test_edge_credits_limits_memory_used_by_vertex_ids(monkeypatch):
    monkeypatch.setattr(kernels, "SPELLED_EDGES", 100, raising=False)
    vertex_ids = [f"{n * 37 % 60:0500}" for n in range(60)]
    # Each edge of the path graph is repeated n_copies times, and the duplicates split its credit.
    n_copies = 64
    edges = list(pairwise(vertex_ids))
    allocated_bytes = []
    baseline_bytes = pa.total_allocated_bytes()

    def generate_batches():
        for _ in range(n_copies):
            rows = [
                (vertex_ids[0], src, dst, src == vertex_ids[0], False)
                for src, dst in edges
            ]
            columns = ["component", "src", "dst", "from_src", "from_dst"]
            yield pa.record_batch(list(map(list, zip(*rows))), columns)
            allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)

    result = [
        row
        for batch in kernels.edge_credits(generate_batches())
        for row in collect_rows(batch)
    ]
    credits = [n_descendants / n_copies for n_descendants in range(len(edges), 0, -1)]
    assert (
        result
        == [(vertex_ids[0], *edge, c, c * c) for edge, c in zip(edges, credits)]
        * n_copies
    )
    assert max(allocated_bytes) < 3 * 500 * len(result) / 5
