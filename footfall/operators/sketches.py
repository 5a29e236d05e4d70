"""Single-pass approximate aggregations that shuffle only fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_format, expr, lit, percentile_approx, posexplode

from footfall.functions.dates import utc_month
from footfall.operators.kinds import stack_by_kind
from footfall.scratch import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
# Frequent-item sketches are merged in this many groups before the final merge.
_MERGE_GROUPS = 256
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def distinct_counts_by_month(reviews: DataFrame) -> DataFrame:
    """Count reviews and estimate distinct users and businesses per UTC month and overall (``all``)."""
    monthly_sketches = reviews.groupBy(utc_month("posted_at").alias("month")).agg(
        expr("count(*) AS n_reviews"),
        expr(f"hll_sketch_agg(user_id, {_HLL_BITS}) AS users"),
        expr(f"hll_sketch_agg(business_id, {_HLL_BITS}) AS businesses"),
    )
    monthly_sketches = materialize(monthly_sketches)
    estimates = [
        expr("coalesce(sum(n_reviews), 0) AS n_reviews"),
        expr("hll_sketch_estimate(hll_union_agg(users)) AS n_users"),
        expr("hll_sketch_estimate(hll_union_agg(businesses)) AS n_businesses"),
    ]
    period = date_format("month", "yyyy-MM").alias("period")
    monthly_counts = (
        monthly_sketches.filter("month IS NOT NULL").groupBy(period).agg(*estimates)
    )
    return monthly_counts.union(monthly_sketches.agg(lit("all"), *estimates))


def heavy_hitters(reviews: DataFrame, share: float = 0.001) -> DataFrame:
    """Return ``kind, id, n_reviews`` for users and businesses with at least ``share`` of the reviews.

    The count error is less than a quarter of ``share``, so every qualifying id is reported
    and no id with less than half of ``share`` is.
    """
    # A sketch tracking k items has an error of at most 3.5 / k of the row count.
    max_tracked = int(16 / share)
    max_results = int(2 / share)
    sketches = (
        stack_by_kind(reviews, f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group")
        .filter("id IS NOT NULL")
        .groupBy("kind", "merge_group")
        .agg(
            expr("count(*) AS total"),
            expr(f"approx_top_k_accumulate(id, {max_tracked}) AS part"),
        )
        .groupBy("kind")
        .agg(
            expr("sum(total) AS total"),
            expr(f"approx_top_k_combine(part, {max_tracked}) AS top"),
        )
    )
    return (
        sketches.selectExpr(
            "kind", "total", f"inline(approx_top_k_estimate(top, {max_results}))"
        )
        .filter(f"count >= {0.75 * share} * total")
        .selectExpr("kind", "item AS id", "count AS n_reviews")
    )


def basket_size_quantiles(
    interactions: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return ``kind, percentile, basket_size`` for distinct businesses per user and vice versa."""
    visits = interactions.select("user_id", "business_id").dropna().distinct()
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        stack_by_kind(visits)
        .groupBy("kind", "id")
        .count()
        .groupBy("kind")
        .agg(
            percentile_approx("count", fractions, _QUANTILE_ACCURACY).alias("sizes"),
            F.max("count").alias("largest"),
        )
        .select("*", posexplode(lit(list(percentiles))).alias("place", "percentile"))
        .selectExpr(
            "kind",
            "percentile",
            "if(percentile = 100, largest, sizes[place]) AS basket_size",
        )
    )
