import random
from itertools import accumulate, combinations

from pyspark.sql.functions import desc, spark_partition_id

from footfall.operators import joins, tiles
from footfall.operators.ranking import with_dense_codes, running_totals, top_per_group
from tests.helpers import (
    assert_same_rows,
    frame,
    get_physical_plan,
    collect_rows,
    spark_settings,
)

KEYED_ID_SCHEMA = "key string, id bigint"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_final_plan(df) -> str:
    df.collect()
    return get_physical_plan(df)


def test_left_lookup_keeps_unmatched_and_null_keys(spark):
    df = frame(spark, [("a",), ("b",), (None,)], "key string")
    lookup_df = frame(spark, [("a", 1)], "name string, n bigint")
    result = joins.lookup(df, lookup_df, {"key": "name"}, "left")
    assert_same_rows(result, [("a", 1), ("b", None), (None, None)])


def test_lookup_uses_skew_join_between_two_aggregations(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    counts_df = df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with spark_settings(spark, skew_join_conf):
        assert "skew=true" not in get_final_plan(
            df.join(counts_df, "key").groupBy("key").sum()
        )
        assert "skew=true" in get_final_plan(
            joins.lookup(df, counts_df, "key").groupBy("key").sum()
        )


def test_block_counts_scale_with_rows_per_join_side(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 5)
    sizes = {"wide": (2, 30), "both": (11, 6), "one-sided": (0, 30), "small": (2, 3)}
    left, right = (
        frame(
            spark,
            [(key, n) for key in sizes for n in range(sizes[key][side])],
            KEYED_ID_SCHEMA,
        )
        for side in (0, 1)
    )
    blocks = tiles.plan_blocks(tiles.count_rows_per_side(left, right, ["key"]), ["key"])
    assert_same_rows(blocks, [("wide", 1, 6), ("both", 3, 2), ("one-sided", 0, 6)])
    result = tiles.tiled_join(left, right, ["key"], blocks)
    assert_same_rows(result, collect_rows(left.join(right.toDF("key", "other"), "key")))


def test_tiled_join_emits_each_pair_once_and_distributes_hot_key(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 5)
    monkeypatch.setattr(tiles, "task_count", lambda df: 8)
    skewed_df = frame(
        spark,
        [("small", 1), ("small", 2), *(("hot", n) for n in range(60))],
        KEYED_ID_SCHEMA,
    )
    blocks = tiles.plan_blocks(
        tiles.count_rows_per_side(skewed_df, skewed_df, ["key"]), ["key"]
    )
    pairs_df = tiles.tiled_join(skewed_df, skewed_df, ["key"], blocks).filter(
        "id_1 < id_2"
    )
    assert_same_rows(
        pairs_df, [("small", 1, 2), *(("hot", *p) for p in combinations(range(60), 2))]
    )
    partition_sizes = [
        n for _, n in collect_rows(pairs_df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).selectExpr("id % 2 AS key", "id")
    top_df = top_per_group(df, ["key"], [desc("id")], 2)
    assert_same_rows(top_df, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])
    assert "row_number(), 2, Partial" in get_final_plan(top_df)


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(1)
    groups = {"large": rng.sample(range(1000), 300), "small": [5, 3], None: [7, 8]}
    rows = [(group, value) for group, values in groups.items() for value in values]
    df = frame(spark, rows, "g string, v bigint")
    expected = [
        (group, value, rank, total)
        for group, values in groups.items()
        for ordered in [sorted(values, reverse=True)]
        for rank, (value, total) in enumerate(zip(ordered, accumulate(ordered)), 1)
    ]
    with spark_settings(spark, NO_COALESCE_CONF):
        result = running_totals(
            df, [desc("v")], {"place": "1L", "total": "v"}, by=["g"]
        )
        assert_same_rows(result, expected)


def test_dense_codes_follow_code_point_order(spark):
    ids = ["9", "10", "a", "A", "a ", "\U0001f601", "ｚ", *map(str, range(100, 300))]
    with spark_settings(spark, NO_COALESCE_CONF):
        codes_df = with_dense_codes(frame(spark, zip(ids), "id string"), "id")
        assert_same_rows(
            codes_df, [(name, code) for code, name in enumerate(sorted(ids))]
        )
