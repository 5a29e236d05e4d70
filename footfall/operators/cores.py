"""Match sets by their cores, the very popular elements that they hold, without listing the pairs.

Such elements make nearly all matches of a dense collection. Sets with equal cores form a group,
and the groups are compared in tiles, as exact bitsets. A tile hands back only what is asked of it:
a spanning forest, a count or a sum for each group, its best partners, or a histogram. Pairs that
also share a rarer element are few, and still come from the overlap join.

A forest needs few of the tiles. Neighbouring blocks already connect most of a dense collection,
and what is connected need not be compared again (Sutton, Ben-Nun and Barak, 2018). Degrees need no
tiles between cores that are drawn from the same small palette of elements.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
)

from footfall.kernels import bitsets
from footfall.operators.joins import lookup
from footfall.operators.overlap import JACCARD, SetIndex, Threshold
from footfall.operators.palettes import counts_within_palettes, with_palettes
from footfall.operators.ranking import with_row_number
from footfall.operators.sets import symmetrize_pairs
from footfall.operators.tiles import in_tiles
from footfall.scratch import materialize, materialize_with_metric

# The lowest tier of popularity that belongs to a core.
CORE_TIER = 2
# If no more sets than this could match by their core alone, their pairs are simply listed.
FEW_SETS = 512
# A core is kept in one row. The pairs of a set with a longer core are listed instead.
LONGEST_CORE = 2048
# A block has about this many elements. Each core counts some more, which bounds their number.
BLOCK_ELEMENTS = 262_144
_CORE_ELEMENTS = 48
# Looking for palettes takes further jobs, which do not pay if no more blocks than this meet.
FEW_BLOCKS = 8

_EVERYONE = -1

_MIN_RING_BLOCKS = 3
# The blocks that a block meets: those beside it in a ring, all that may hold a new partner, or
# only those of the other kind, open or main.
_ADJACENT_BLOCKS = "array_distinct(transform(sequence(-1, 1), step -> pmod(block + step, open_blocks)))"
_ALL_OPEN_BLOCKS = (
    "sequence(0, open_blocks - 1 + if(block < open_blocks, main_blocks, 0))"
)
_CROSS_BLOCKS = (
    f"filter({_ALL_OPEN_BLOCKS}, other -> greatest(block, other) >= open_blocks)"
)


@dataclass(frozen=True)
class CoreIndex:
    """The sets that could match by their core alone.

    ``sets`` has ``id, size, core, part``, with the core's rarest element first; only sets of the
    same part are compared. Sets of different sizes are grouped apart if ``by_size``. ``long`` has
    the ids whose cores are too long, if there are any.
    """

    sets: DataFrame
    long: DataFrame | None
    index: SetIndex
    threshold: Threshold
    by_size: bool

    @classmethod
    def of(
        cls, index: SetIndex, threshold: Threshold, by_size: bool = False
    ) -> Self | None:
        """The cores of the sets of ``index``, or None if they would save little."""
        length = f"coalesce(try_element_at(from_tier, {CORE_TIER}), 0) AS n"
        able, (n_sets, n_long) = materialize_with_metric(
            index.sets.selectExpr("id", "size", length).filter(
                threshold.met_by("n", "size", "n")
            ),
            f"struct(count_if(n <= {LONGEST_CORE}), count_if(n > {LONGEST_CORE}))",
        )
        if n_sets <= FEW_SETS:
            return None
        held = lookup(
            index.members, index.popular.filter(f"tier >= {CORE_TIER}"), "element"
        )
        sets = (
            lookup(held, able.filter(f"n <= {LONGEST_CORE}"), "id")
            .groupBy("id", "size")
            .agg(
                expr(
                    "sort_array(collect_list(struct(popularity, serial))).serial AS core"
                )
            )
            .withColumn("part", lit(0))
        )
        long = able.filter(f"n > {LONGEST_CORE}").select("id") if n_long else None
        return cls(
            materialize(sets), long, index, threshold, by_size or threshold.jaccard > 0
        )

    def within(self, parts: DataFrame) -> Self:
        """The same cores, divided as in a table ``id, part``. Sets without a part are left out."""
        return replace(
            self, sets=materialize(lookup(self.sets.drop("part"), parts, "id"))
        )

    def listed_pairs(self) -> DataFrame:
        """The matching pairs that share a rarer element, or that have a set with a long core."""
        pairs = replace(self.index, highest_cut=CORE_TIER).pairs(self.threshold)
        if self.long is None:
            return pairs
        for side in ("id_1", "id_2"):
            pairs = lookup(pairs, self.long, {side: "id"}, "anti")
        return pairs.union(self.index.pairs(self.threshold, involving=self.long))

    def spanning_pairs(
        self, bounds: Sequence[int], components_of: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """``threshold, id_1, id_2``: a few links that connect all that matches by cores connect.

        Each of the ``bounds`` on the common elements, none below the own, gives one graph.
        ``components_of`` turns links ``src, dst`` into ``vertex, component``.
        """
        kernel = partial(
            bitsets.spanning_forests, bounds=bounds, jaccard=self.threshold.jaccard
        )

        def forests_in(tiles: DataFrame) -> DataFrame:
            return materialize(
                _apply_tile_kernel(
                    tiles, kernel, "0 AS threshold", "id AS id_1", "id AS id_2"
                )
            )

        gathered, most_blocks = self._gathered
        forests = forests_in(_replicate_to_tiles(gathered, _ADJACENT_BLOCKS))
        if most_blocks > _MIN_RING_BLOCKS:
            # What the strictest bound connects is connected under all of them.
            strictest = forests.filter(f"threshold = {max(bounds)}").drop("threshold")
            known = components_of(strictest.toDF("src", "dst")).select(
                "vertex", "component"
            )
            gathered, _ = self._gather(
                lookup(self._groups, known, {"id": "vertex"}, "left")
            )
            forests = forests.union(
                forests_in(_replicate_to_tiles(gathered, _ALL_OPEN_BLOCKS))
            )
        # The sets of a group are connected if the group matches itself, or any other.
        each = explode(lit(list(bounds))).alias("threshold")
        alike = replace(self.threshold, common="threshold").met_by(
            "size(core)", "size", "size"
        )
        linked = self._groups.select("*", each).filter(alike).select("id", "threshold")
        linked = linked.union(
            symmetrize_pairs(forests, "threshold").drop("id_2")
        ).distinct()
        attached = lookup(
            self._members.filter("id <> leader"), linked, {"leader": "id"}
        )
        return forests.union(attached.select("threshold", "leader", "id"))

    def degrees(self, bounds: Sequence[int]) -> DataFrame:
        """``threshold, id, degree``: with how many other cores each shares that many elements."""
        kernel = partial(bitsets.partner_counts, bounds=bounds)
        columns = "0 AS threshold", "id", "0L AS n"
        groups = with_palettes(self._groups) if self._gathered[1] > FEW_BLOCKS else None
        if groups is None:
            counts = _apply_tile_kernel(self._tiles, kernel, *columns)
        else:
            gathered, _ = self._gather(groups.withColumn("component", col("palette")))
            between = _apply_tile_kernel(
                _replicate_to_tiles(gathered.drop("width", "bits"), _ALL_OPEN_BLOCKS),
                kernel,
                *columns,
            )
            counts = between.union(counts_within_palettes(groups, bounds))
        others = counts.groupBy("threshold", "id").agg((F.sum("n") - 1).alias("degree"))
        linked = lookup(self._members, others.filter("degree > 0"), {"leader": "id"})
        return linked.select("threshold", "id", "degree")

    def received(self, senders: DataFrame, receivers: DataFrame) -> DataFrame:
        """``id, value``: for each of the ``receivers``, the sum over the senders that it matches.

        ``senders`` has ``id`` and a positive ``value``. Only common elements decide a match, and
        a receiver without one has no row.
        """
        total = F.sum("value").alias("value")
        sent = lookup(self._members, senders, "id").groupBy("leader").agg(total)
        waiting = lookup(self._members, receivers, "id", "semi")
        # As one component the senders fill the main blocks, which leaves the open ones to the rest.
        sides = sent.withColumn("component", lit(0)).unionByName(
            waiting.select("leader").distinct(), allowMissingColumns=True
        )
        gathered, _ = self._gather(
            materialize(lookup(self._groups, sides, {"id": "leader"}))
        )
        kernel = partial(bitsets.matched_sums, bound=self.threshold.common)
        sums = (
            _apply_tile_kernel(
                _replicate_to_tiles(gathered, _CROSS_BLOCKS), kernel, "id", "value"
            )
            .groupBy("id")
            .agg(total)
        )
        return lookup(waiting, sums, {"leader": "id"}).select("id", "value")

    def best_partners(self, quota: str) -> DataFrame:
        """``id_1, id_2, score``: each set with its best matches by cores, itself included.

        The score is the Jaccard similarity if ``by_size``, and otherwise the number of common
        elements. Ties go to the smaller id. ``quota`` is SQL that does not fall with ``size``.
        """
        score = expr(JACCARD if self.by_size else "common")
        rank = row_number().over(
            Window.partitionBy("id_1").orderBy(score.desc(), "id_2")
        )

        def best(offers: DataFrame) -> DataFrame:
            return offers.withColumn("rank", rank).filter("rank <= quota")

        bound = self.threshold.common
        kernel = partial(bitsets.best_partners, bound=bound, by_jaccard=self.by_size)
        sides = (
            f"{name} AS {name}_{side}" for side in (1, 2) for name in ("id", "size")
        )
        tiles = self._tiles.withColumn("quota", expr(quota))
        groups = _apply_tile_kernel(
            tiles, kernel, *sides, "quota", "copies", "0L AS common"
        )
        places = expr("explode(sequence(1, least(copies, quota - rank + 1)))")
        numbered = with_row_number(self._members, ["id"], "place", by=["leader"])
        drawn = lookup(
            best(groups).withColumn("place", places),
            numbered,
            {"id_2": "leader", "place": "place"},
        )
        chosen = best(drawn.drop("id_2").withColumnRenamed("id", "id_2"))
        inherited = lookup(self._members, chosen, {"leader": "id_1"})
        return inherited.select(col("id").alias("id_1"), "id_2", score.alias("score"))

    def similarity_counts(self, described: DataFrame) -> DataFrame:
        """``tenth, pairs, meetings``: histograms that add up to all matches by cores.

        ``described`` gives each ``id`` a ``weight`` and sorted ``marks``. A pair that shares a
        mark counts by the product of its weights, in both orders, and so does a set with itself.
        """
        marked = replace(self, sets=lookup(self.sets, described, "id"), by_size=True)
        kernel = partial(bitsets.similarity_counts, bound=self.threshold.common)
        return _apply_tile_kernel(
            marked._tiles, kernel, "0 AS tenth", "0L AS pairs", "0L AS meetings"
        )

    @property
    def _identity(self) -> list[str]:
        marks = ["marks"] if "marks" in self.sets.columns else []
        return ["part", "core", *marks, "size"] if self.by_size else ["part", "core"]

    @cached_property
    def _groups(self) -> DataFrame:
        """``part, core, copies``, with the smallest ``id`` and the largest ``size`` of each."""
        weight = "weight" if "weight" in self.sets.columns else "1"
        measures = "min(id) AS id", "max(size) AS largest", f"sum({weight}) AS copies"
        groups = self.sets.groupBy(self._identity).agg(*map(expr, measures))
        return materialize(groups.drop("size").withColumnRenamed("largest", "size"))

    @cached_property
    def _members(self) -> DataFrame:
        leaders = self._groups.selectExpr(*self._identity, "id AS leader")
        return materialize(
            lookup(self.sets, leaders, self._identity).select("id", "leader")
        )

    @cached_property
    def _gathered(self) -> tuple[DataFrame, int]:
        return self._gather(self._groups.selectExpr("*", "int(NULL) AS component"))

    @property
    def _tiles(self) -> DataFrame:
        return _replicate_to_tiles(self._gathered[0], _ALL_OPEN_BLOCKS)

    def _gather(self, groups: DataFrame) -> tuple[DataFrame, int]:
        """Each group in a ``block`` of its gatherings ``part, anchor``, and the most open blocks.

        Groups gather on each ``anchor`` that may be the first element they share. Where that would
        bring more pairs together than a part has, all of its groups gather just once.

        The largest known ``component`` of a gathering fills its main blocks, which do not meet
        each other. They are numbered after the open blocks, which hold all other groups.
        """
        rest = "(size(core) - place)"
        anchors = (
            f"filter(core, (_, place) -> {self.threshold.met_by(rest, 'size', rest)})"
        )
        entries = groups.selectExpr(
            "*",
            f"posexplode(array_prepend({anchors}, {_EVERYONE}L)) AS (place, anchor)",
        ).withColumn("place", col("place") - 1)
        known = "int(component IS NOT NULL)"
        largest = (
            f"max(struct(n * {known} AS n, load * {known} AS load, component)) AS main"
        )
        gatherings = (
            entries.groupBy("part", "anchor", "component")
            .agg(
                count("*").alias("n"),
                expr(f"sum(size(core) + {_CORE_ELEMENTS}) AS load"),
            )
            .groupBy("part", "anchor")
            .agg(
                F.sum("n").alias("all_n"),
                F.sum("load").alias("all_load"),
                expr(largest),
            )
            .selectExpr(
                "part",
                "anchor",
                "main.component AS main_component",
                f"ceil(main.load / {BLOCK_ELEMENTS}) AS main_blocks",
                f"ceil((all_load - main.load) / {BLOCK_ELEMENTS}) AS open_blocks",
                f"(pow(all_n, 2) - pow(main.n, 2)) * if(anchor = {_EVERYONE}, -1, 1) AS pairs",
            )
        )
        plans = gatherings.groupBy("part").agg(expr("sum(pairs) >= 0 AS once"))
        chosen = lookup(gatherings, plans, "part").filter(
            f"(anchor = {_EVERYONE}) = once"
        )
        chosen, most_blocks = materialize_with_metric(
            chosen.filter("open_blocks > 0").drop("pairs", "once"),
            "coalesce(max(open_blocks), 0)",
        )
        in_main, in_open = (
            f"pmod(xxhash64(id), {kind}_blocks)" for kind in ("main", "open")
        )
        block = expr(
            f"if(component = main_component, open_blocks + {in_main}, {in_open})"
        )
        placed = lookup(entries, chosen, ["part", "anchor"]).withColumn("block", block)
        return placed.drop("component", "main_component"), most_blocks


def _replicate_to_tiles(gathered: DataFrame, others: str) -> DataFrame:
    """Each group in a tile ``part, anchor, block_1, block_2`` for each block in ``others``."""
    sides = {"block_1": least("block", "other"), "block_2": greatest("block", "other")}
    paired = gathered.withColumn("other", explode(expr(others)))
    return paired.withColumns(sides).drop("other", "open_blocks", "main_blocks")


def _apply_tile_kernel(tiles: DataFrame, kernel: Callable, *columns: str) -> DataFrame:
    """Run a kernel on each tile. ``columns`` are SQL with the names and types of its output."""
    tile = ["part", "anchor", "block_1", "block_2"]
    return in_tiles(tiles, tile, kernel, tiles.selectExpr(*columns).schema)
