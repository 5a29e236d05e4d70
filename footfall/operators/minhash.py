"""MinHash signatures and banded locality-sensitive hashing (LSH) for sets (Broder, 1997)."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, expr, sort_array, xxhash64

from footfall.functions.hashing import MERSENNE_PRIME, LinearHash
from footfall.operators import tiles
from footfall.operators.joins import lookup, add_column_suffix, task_count
from footfall.operators.ranking import with_dense_codes, top_per_group
from footfall.operators.sets import join_pair_attributes
from footfall.scratch import materialize, materialize_with_metric

ROWS_PER_BAND = 2
SKETCH_SIZE = 200
# Target number of signature bands per task when grouping into buckets.
TASK_BANDS = 1_000_000
# Target number of pairwise bucket collisions aggregated per task.
TASK_AGREEMENTS = 1_000_000


def with_ordinal_code(members: DataFrame) -> DataFrame:
    """Add ``code``: the element's zero-based index among all distinct elements."""
    return lookup(
        members,
        with_dense_codes(members.select("element").distinct(), "element"),
        "element",
    )


def with_hash_code(members: DataFrame) -> DataFrame:
    """Add ``code``: a stable hash of the element, computed without a shuffle."""
    return members.selectExpr("*", f"pmod(xxhash64(element), {MERSENNE_PRIME}) AS code")


def compute_signatures(coded: DataFrame, family: Sequence[LinearHash]) -> DataFrame:
    """Return ``id, size, signature``, with the minimum of each hash over the set's codes."""
    min_hashes = ", ".join(
        f"min(({a}L * code + {b}) % {modulus})" for a, b, modulus in family
    )
    # A signature is far larger than a member row, so colocate each set's rows before
    # aggregating. Range partitioning does that while still splitting very large sets.
    partitioned = coded.select("id", "code").repartitionByRange(
        task_count(coded), "id", "code"
    )
    return partitioned.groupBy("id").agg(
        expr("count(*) AS size"), expr(f"array({min_hashes}) AS signature")
    )


def shared_buckets(signatures: DataFrame, rows: int = ROWS_PER_BAND) -> DataFrame:
    """Return ``band, hash_1, ..., ids`` for buckets with two or more sets, for inspection."""
    hashes = (
        expr(f"signature[band * {rows} + {row}] AS hash_{row + 1}")
        for row in range(rows)
    )
    ids = sort_array(collect_list("id")).alias("ids")
    bands = _explode_bands(signatures, rows, task_count(signatures))
    return bands.groupBy("band", *hashes).agg(ids).filter("size(ids) > 1")


def candidate_pairs(
    signatures: DataFrame, family: Sequence[LinearHash], rows: int = ROWS_PER_BAND
) -> DataFrame:
    """Return ``id_1 < id_2, n_bands`` for pairs of sets that collide in at least one band."""
    collisions = LshBuckets.of(signatures, family, rows).agreements()
    return collisions.groupBy("id_1", "id_2").agg(expr("int(sum(n_bands)) AS n_bands"))


@dataclass(frozen=True)
class LshBuckets:
    """LSH buckets that contain two or more sets; ``largest`` is the maximum bucket size.

    Two MinHash values are equal if and only if they come from the same code, and the same codes
    tend to be the argmin in many bands. Buckets are therefore keyed by their argmin codes (the
    ``winners`` columns). A set has one row per bucket instead of one per band, with a bitmask
    (the ``words`` columns) of the bands in which those codes are the argmin.
    """

    wins: DataFrame
    sizes: DataFrame
    largest: int
    winners: Sequence[str]
    words: Sequence[str]

    @classmethod
    def of(cls, signatures: DataFrame, family: Sequence[LinearHash], rows: int) -> Self:
        """Bucket signatures computed with ``family``, using bands of ``rows`` values."""
        codes = {
            f"winner_{n}": _invert_minhash(family, f"band * {rows} + {n}")
            for n in range(rows)
        }
        mask_cols = [
            f"bands_from_{start}" for start in range(0, len(family) // rows, 64)
        ]
        masks = (
            expr(
                f"bit_or(if(band >> 6 = {index}, 1L << (band & 63), 0L)) AS {mask_col}"
            )
            for index, mask_col in enumerate(mask_cols)
        )
        signatures, n_sets = materialize_with_metric(
            signatures.select("id", "signature")
        )
        n_tasks = max(
            task_count(signatures), n_sets * (len(family) // rows) // TASK_BANDS
        )
        bands = _explode_bands(signatures, rows, n_tasks).withColumns(codes)
        entries = materialize(bands.groupBy("id", *codes).agg(*masks))
        sizes = entries.groupBy(*codes).count().filter("count > 1")
        sizes, max_size = materialize_with_metric(sizes, "coalesce(max(count), 0)")
        return cls(
            materialize(lookup(entries, sizes, [*codes])),
            sizes,
            max_size,
            [*codes],
            mask_cols,
        )

    def split(self, size: int) -> tuple[Self, Self]:
        """Split into buckets with at most ``size`` sets and buckets with more."""
        is_small = col("count") <= size

        def filter_buckets(condition: Column, max_size: int) -> Self:
            entries = self.wins.filter(condition)
            sizes = self.sizes.filter(condition)
            return replace(self, wins=entries, sizes=sizes, largest=max_size)

        return filter_buckets(is_small, min(self.largest, size)), filter_buckets(
            ~is_small, self.largest
        )

    def entries(self) -> DataFrame:
        """Return one row per bucket and set ``id``."""
        return self.wins.drop("count")

    def marks(self) -> DataFrame:
        """Return ``id, marks``: band hashes, shared by sets that collide in these buckets."""
        bands = ", ".join(
            f"filter(sequence({64 * n}, {64 * n + 63}), band -> getbit({mask_col}, band % 64) = 1)"
            for n, mask_col in enumerate(self.words)
        )
        exploded = self.entries().withColumn("band", expr(f"explode(concat({bands}))"))
        band_hashes = sort_array(collect_list(xxhash64("band", *self.winners)))
        return exploded.groupBy("id").agg(band_hashes.alias("marks"))

    def agreements(self, attributes: DataFrame | None = None) -> DataFrame:
        """Return ``id_1 < id_2, n_bands`` rows that sum to each pair's number of matching bands.

        The columns of ``attributes``, a table keyed by ``id``, are joined for both sets.
        """
        entries = (
            self.entries()
            if attributes is None
            else lookup(self.entries(), attributes, "id")
        )
        blocks = None
        if self.largest > tiles.BLOCK_ROWS:
            row_counts = self.sizes.selectExpr(
                "*", "count AS rows_1", "count AS rows_2"
            )
            blocks = tiles.plan_blocks(row_counts, self.winners)
        (n_pairs,) = self.sizes.selectExpr(
            "coalesce(sum(count / 2 * (count - 1)), 0)"
        ).first()
        n_tasks = int(n_pairs // TASK_AGREEMENTS)
        joined = tiles.tiled_join(entries, entries, self.winners, blocks, n_tasks)
        return self._with_common_bands(joined).filter("id_1 < id_2")

    def agreements_of(self, pairs: DataFrame) -> DataFrame:
        """Compute :meth:`agreements` for the given ``id_1, id_2`` without generating other pairs."""
        left, right = (
            add_column_suffix(self.entries(), side, self.winners) for side in (1, 2)
        )
        joined = lookup(lookup(pairs, left, "id_1"), right, ["id_2", *self.winners])
        return self._with_common_bands(joined)

    def _with_common_bands(self, joined: DataFrame) -> DataFrame:
        n_bands = " + ".join(
            f"bit_count({mask_col}_1 & {mask_col}_2)" for mask_col in self.words
        )
        return joined.selectExpr("*", f"{n_bands} AS n_bands").filter("n_bands > 0")


def bottom_k_sketches(members: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """Return ``id, sketch``: each set's ``k`` smallest element hashes, or all if it has fewer."""
    hashes = members.selectExpr("id", "xxhash64(element) AS hash")
    bottom_k = top_per_group(hashes, ["id"], ["hash"], k)
    return bottom_k.groupBy("id").agg(expr("sort_array(collect_list(hash)) AS sketch"))


def estimate_jaccard(
    pairs: DataFrame, sketches: DataFrame, k: int = SKETCH_SIZE
) -> DataFrame:
    """Add a Jaccard ``estimate`` to each ``id_1, id_2`` pair; null if either set has no sketch.

    The ``k`` smallest hashes of the union are a uniform sample of it, so the standard
    error is at most ``0.5 / sqrt(k)``, and zero if the union has at most ``k`` elements.
    """
    sample = f"slice(sort_array(array_union(sketch_1, sketch_2)), 1, {k})"
    intersection = "array_intersect(sample, array_intersect(sketch_1, sketch_2))"
    return (
        join_pair_attributes(pairs, sketches, "left")
        .selectExpr("*", f"{sample} AS sample")
        .selectExpr(
            *pairs.columns,
            f"array_size({intersection}) / array_size(sample) AS estimate",
        )
    )


def _explode_bands(signatures: DataFrame, rows: int, n_tasks: int) -> DataFrame:
    """Explode each signature into one row per ``band`` of ``rows`` values."""
    bands = f"sequence(0, int(size(signature) div {rows}) - 1)"
    return signatures.repartition(n_tasks, "id").selectExpr(
        "*", f"explode({bands}) AS band"
    )


def _invert_minhash(family: Sequence[LinearHash], place: str) -> Column:
    """Invert the hash at signature index ``place``, giving the code modulo that hash's modulus."""

    def element_at_sql(values: Iterable[int]) -> str:
        return f"array({', '.join(map(str, values))})[{place}]"

    offset = element_at_sql(h.offset for h in family)
    modulus = element_at_sql(h.modulus for h in family)
    inverse = element_at_sql(pow(h.multiplier, -1, h.modulus) for h in family)
    return expr(f"pmod((signature[{place}] - {offset}) * {inverse}, {modulus})")
