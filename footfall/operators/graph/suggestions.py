"""Link prediction by number of common neighbours (Liben-Nowell and Kleinberg, 2007)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from footfall.operators.cores import CoreIndex
from footfall.operators.graph.structure import to_directed_edges
from footfall.operators.joins import lookup
from footfall.operators.overlap import SetIndex, Threshold
from footfall.operators.ranking import top_per_group, with_row_number
from footfall.operators.sets import symmetrize_pairs
from footfall.scratch import materialize


def suggest_links(edges: DataFrame, k: int) -> DataFrame:
    """Return ``vertex, rank, suggested, n_common`` for each vertex's top ``k`` non-neighbours.

    Ties are broken by smallest id. The result is exact without enumerating all pairs of a hub's
    neighbours: the overlap join finds pairs with multiple common neighbours, tiles select the top
    pairs that share only hubs, and among pairs with a single common neighbour only the smallest
    ids can qualify.
    """
    members = materialize(to_directed_edges(edges).toDF("id", "element"))
    index = SetIndex.of(members)
    min_overlap = Threshold(common=2)
    # Over-fetch, since the vertex itself and its existing neighbours are filtered out later.
    quota = f"size + {k + 1}"
    candidates = _smallest_id_candidates(
        members, index.sets.selectExpr("id", f"{quota} AS quota")
    )
    if cores := CoreIndex.of(index, min_overlap):
        candidates = candidates.union(cores.best_partners(quota))
        pairs = cores.listed_pairs()
    else:
        pairs = index.pairs(min_overlap)

    candidates = candidates.union(symmetrize_pairs(pairs, "common")).filter(
        "id_1 <> id_2"
    )
    common_counts = candidates.groupBy("id_1", "id_2").agg(
        F.max("common").alias("n_common")
    )
    non_adjacent = lookup(
        common_counts, members, {"id_1": "id", "id_2": "element"}, "anti"
    )
    top_k = top_per_group(non_adjacent, ["id_1"], [desc("n_common"), "id_2"], k)
    return top_k.selectExpr("id_1 AS vertex", "rank", "id_2 AS suggested", "n_common")


def _smallest_id_candidates(members: DataFrame, quotas: DataFrame) -> DataFrame:
    """Pair each vertex with the ``quota`` smallest ids adjacent to each of its neighbours.

    Returns ``id_1, id_2, common``.
    """
    ranked = with_row_number(members, ["id"], "place", by=["element"])
    with_limits = lookup(
        lookup(members, quotas, "id"), members.groupBy("element").count(), "element"
    )
    positions_expr = "explode(sequence(1, least(quota, count))) AS place"
    probes = with_limits.selectExpr("id AS id_1", "element", positions_expr)
    matches = lookup(probes, ranked, ["element", "place"])
    return matches.selectExpr("id_1", "id AS id_2", "1L AS common")
