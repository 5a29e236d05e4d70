"""Size-bounded sharding by extendible hashing (Fagin et al., 1979), using only built-in functions.

Each bucket holds the rows whose hash starts with its bit prefix. Sharding starts from a single
bucket, and a bucket splits on the next bit only while it exceeds the size limit. As a corpus
grows, shards that still fit therefore keep their names and all their rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    conv,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    rpad,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from footfall.operators.joins import TASK_BYTES, lookup, task_count, union_all
from footfall.operators.ranking import with_row_number
from footfall.scratch import materialize, materialize_with_metric

SHARD_BYTES = 64 << 20
# Maximum number of additional prefix bits to split on in one pass over the hashes.
BITS_PER_PASS = 12
# Bucket directories with up to this many entries are broadcast; larger ones use a shuffle join.
MAX_BROADCAST = 2_000_000

_HASH_BITS = 60


def with_shard(
    docs: DataFrame,
    max_bytes: int = SHARD_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
    bits_per_pass: int = BITS_PER_PASS,
    max_broadcast: int = MAX_BROADCAST,
) -> DataFrame:
    """Add a ``shard`` column such that no shard exceeds ``max_bytes`` of UTF-8 text.

    A shard name is ``b`` followed by its bit prefix, such as ``b0110``. The hash covers both id and
    text, so a frequent source, id or text does not cause skew. Rows with the same id and text share
    a hash; if they overflow a bucket, they go to the overflow pages ``b0110-0``, ``b0110-1`` and so
    on. A single text that exceeds the limit gets its own shard and is not split.

    Null and empty texts count as zero bytes. All rows are preserved, empty input has no shards, and
    an existing ``shard`` column is replaced.
    """
    return _assign_shards(docs, max_bytes, doc_id, text, bits_per_pass, max_broadcast)[
        0
    ]


def write_shards(
    docs: DataFrame,
    path: str,
    max_bytes: int = SHARD_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write one Parquet file per shard to new ``path/shard=NAME`` directories and read them back.

    The number of write tasks scales with the total text size, so each gets about one full shard.
    """
    sharded, n_bytes = _assign_shards(
        docs, max_bytes, doc_id, text, BITS_PER_PASS, MAX_BROADCAST
    )
    n_tasks = max(task_count(docs), n_bytes // max(max_bytes // 2, TASK_BYTES))
    repartitioned = sharded.repartitionById(n_tasks, _write_partition_id(n_tasks))
    repartitioned.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _write_partition_id(n_tasks: int) -> Column:
    """Range-partition shards by hash prefix, sending overflow pages to consecutive partitions.

    Hash-partitioning by name would leave some tasks idle and give others several full shards.
    """
    prefix, page = (
        regexp_extract("shard", "b([01]*)-?([0-9]*)", group) for group in (1, 2)
    )
    range_fraction = (
        conv(rpad(prefix, _HASH_BITS, "0"), 2, 10).cast("double") / 2**_HASH_BITS
    )
    return (
        (floor(range_fraction * n_tasks) + zeroifnull(page.try_cast("long"))) % n_tasks
    ).cast("int")


def _assign_shards(
    docs: DataFrame,
    max_bytes: int,
    doc_id: str,
    text: str,
    bits_per_pass: int,
    max_broadcast: int,
) -> tuple[DataFrame, int]:
    """Return the rows with a ``shard`` column, and the total text size in bytes."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive.")
    rows = docs.select(
        struct("*").alias("row"),
        shiftrightunsigned(xxhash64(doc_id, text), 64 - _HASH_BITS).alias("hash"),
        coalesce(octet_length(text), lit(0)).alias("bytes"),
    )
    entries, n_bytes = materialize_with_metric(
        rows.drop("row"), "coalesce(sum(bytes), 0)"
    )
    buckets, bucket_stats = materialize_with_metric(
        _split_buckets(entries, max_bytes, bits_per_pass),
        "named_struct('n', count(*), 'overflowing', count(rows_per_page))",
    )
    assigned = _look_up_buckets(rows, buckets, bucket_stats.n, max_broadcast)
    if bucket_stats.overflowing:
        overflow_rows = assigned.filter("rows_per_page IS NOT NULL")
        assigned = union_all(
            [
                assigned.filter("rows_per_page IS NULL"),
                _paginate_overflow(overflow_rows),
            ]
        )
    sharded = assigned.withColumn("row", col("row").withField("shard", col("shard")))
    return sharded.select("row.*"), n_bytes


def _split_buckets(entries: DataFrame, max_bytes: int, bits_per_pass: int) -> DataFrame:
    """Return ``depth, prefix, rows_per_page`` for each final bucket.

    Each pass aggregates the unresolved entries into cells by a longer prefix and rolls the sums up
    to the shorter prefixes. A cell's bucket is its shortest prefix that needs no further split.
    ``rows_per_page`` is null unless the bucket overflows.
    """
    bucket_dfs, min_depth = [], 0
    while True:
        max_depth = min(min_depth + bits_per_pass, _HASH_BITS)
        entries = entries.withColumn("cell", shiftright("hash", _HASH_BITS - max_depth))
        cells = entries.groupBy("cell").agg(
            F.sum("bytes").alias("bytes"),
            F.max("bytes").alias("largest"),
            F.min("hash").alias("low"),
            F.max("hash").alias("high"),
        )
        ancestors = (
            materialize(cells)
            .withColumn("depth", explode(sequence(lit(min_depth), lit(max_depth))))
            .withColumn("prefix", expr(f"shiftright(cell, {max_depth} - depth)"))
        )
        overflow_condition = f"sum(bytes) > greatest({max_bytes}, max(largest))"
        page_size_expr = f"greatest({max_bytes} div greatest(max(largest), 1), 1)"
        nodes = ancestors.groupBy("depth", "prefix").agg(
            expr(f"sum(bytes) <= {max_bytes} OR min(low) = max(high) AS final"),
            expr(f"if({overflow_condition}, {page_size_expr}, NULL) AS rows_per_page"),
        )
        bucket_expr = (
            "min(struct(depth, prefix, rows_per_page)) FILTER (WHERE final) AS bucket"
        )
        cell_buckets = (
            lookup(ancestors, nodes, ["depth", "prefix"])
            .groupBy("cell")
            .agg(expr(bucket_expr))
        )
        cell_buckets, n_unresolved = materialize_with_metric(
            cell_buckets, "count_if(bucket IS NULL)"
        )
        bucket_dfs.append(cell_buckets.filter("bucket IS NOT NULL").select("bucket.*"))
        if not n_unresolved:
            return union_all(bucket_dfs).distinct()
        entries = materialize(
            lookup(entries, cell_buckets.filter("bucket IS NULL"), "cell", "semi")
        )
        min_depth = max_depth + 1


def _look_up_buckets(
    rows: DataFrame, buckets: DataFrame, n_buckets: int, max_broadcast: int
) -> DataFrame:
    """Return ``row, shard, rows_per_page`` by joining to a directory keyed on leading hash bits.

    The directory has at most twice as many slots as there are buckets. A shallow bucket spans
    several slots, while the few deeper buckets share a slot and are matched on their full prefix.
    """
    slot_bits = n_buckets.bit_length()
    first_slot = (
        f"shiftright(shiftleft(prefix, {_HASH_BITS} - depth), {_HASH_BITS - slot_bits})"
    )
    n_slots = f"shiftleft(1L, greatest({slot_bits} - depth, 0))"
    directory = buckets.selectExpr(
        "*",
        "concat('b', lpad(bin(prefix), depth, '0')) AS shard",
        f"explode(sequence({first_slot}, {first_slot} + {n_slots} - 1)) AS slot",
    )
    if 3 * n_buckets <= max_broadcast:
        directory = broadcast(directory)
    join_condition = (
        f"shiftright(hash, {_HASH_BITS - slot_bits}) = slot"
        f" AND shiftright(hash, {_HASH_BITS} - depth) = prefix"
    )
    return rows.join(directory, expr(join_condition)).select(
        "row", "shard", "rows_per_page"
    )


def _paginate_overflow(copies: DataFrame) -> DataFrame:
    """Assign rows of overflowing buckets to pages, without moving a whole bucket to one task."""
    rows_with_id = materialize(
        copies.withColumn("serial", monotonically_increasing_id())
    )
    return with_row_number(
        rows_with_id, ["serial"], "position", by=["shard"]
    ).selectExpr(
        "row",
        "concat(shard, '-', (position - 1) div rows_per_page) AS shard",
        "rows_per_page",
    )
