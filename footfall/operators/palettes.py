"""Count matches in linear time among many sets drawn from the same few elements.

Users in one town each visit a subset of its popular businesses; this small universe of elements is
a *palette*. A lookup table with one cell per subset of the palette gives all their degrees, however
many users there are. Palette assignment affects only the execution plan: a core that does not fit
a palette is still compared with the others in tiles.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, monotonically_increasing_id, size

from footfall.kernels import subsets
from footfall.operators.joins import lookup
from footfall.operators.ranking import top_per_group
from footfall.operators.tiles import in_tiles
from footfall.scratch import materialize, materialize_with_metric

# Maximum elements per palette. At this width, a task holds up to three 128 MB tables.
MAX_PALETTE_WIDTH = 24
# An element is in another's palette if it occurs in at least 1 / RAREST of that element's cores.
RAREST = 16
# A palette is used only if its cores form more than this many pairs per step over its table.
PAIRS_PER_STEP = 1

_ELEMENT_KEY = ["part", "element"]


def with_palettes(groups: DataFrame) -> DataFrame | None:
    """Add ``palette, width, bits`` to distinct ``part, core, copies`` rows.

    A core's candidate palette is the elements that often co-occur with its rarest, most local
    element. ``bits`` encodes the core as a bitmask over them. All three columns are null for a
    core without a palette. Returns None if no palette is worth its cost.
    """
    with_rarest = groups.selectExpr("*", "core[0] AS element")
    assigned = lookup(with_rarest, _cooccurring_elements(groups), _ELEMENT_KEY, "left")
    covering_elements = "if(size(array_except(core, elements)) = 0, elements, NULL)"
    assigned = materialize(assigned.withColumn("elements", expr(covering_elements)))
    core_counts = (
        assigned.filter("elements IS NOT NULL").groupBy("part", "elements").count()
    )
    palettes, n_palettes = materialize_with_metric(
        core_counts.withColumn("width", size("elements"))
        .filter(f"pow(count, 2) > {PAIRS_PER_STEP} * width * pow(2, width)")
        .withColumn("palette", monotonically_increasing_id())
    )
    if not n_palettes:
        return None
    bit = "shiftleft(1L, int(array_position(elements, held)) - 1)"
    bitmask = f"aggregate(core, 0L, (so_far, held) -> so_far | {bit}) AS bits"
    joined = lookup(assigned, palettes, ["part", "elements"], "left")
    return materialize(joined.selectExpr(*groups.columns, "palette", "width", bitmask))


def counts_within_palettes(groups: DataFrame, bounds: Sequence[int]) -> DataFrame:
    """Return ``threshold, id, n``: copies in a core's palette sharing ``threshold`` of its bits."""
    assigned = groups.filter("palette IS NOT NULL")
    counts = in_tiles(
        assigned.select("palette", "width", "bits", "copies"),
        ["palette"],
        partial(subsets.partner_counts, bounds=bounds),
        "threshold int, palette long, bits long, n long",
    )
    return lookup(counts, assigned, ["palette", "bits"]).select("threshold", "id", "n")


def _cooccurring_elements(cores: DataFrame) -> DataFrame:
    """Return ``part, element, elements``: the elements that often co-occur with each element.

    Each core is counted under only one of its elements, sampled by the core's hash.
    """
    sampled_element = "core[int(pmod(xxhash64(core), size(core)))] AS element"
    small_cores = cores.filter(f"size(core) <= {MAX_PALETTE_WIDTH}")
    element_pairs = small_cores.selectExpr(
        "part", sampled_element, "explode(core) AS other"
    )
    pair_counts = element_pairs.groupBy(*_ELEMENT_KEY, "other").count()
    return (
        top_per_group(
            pair_counts, _ELEMENT_KEY, [desc("count"), "other"], MAX_PALETTE_WIDTH
        )
        .withColumn("n_cores", F.max("count").over(Window.partitionBy(*_ELEMENT_KEY)))
        .filter(f"{RAREST} * count >= n_cores")
        .groupBy(*_ELEMENT_KEY)
        .agg(expr("sort_array(collect_list(other)) AS elements"))
    )
