"""Ranks and running totals that avoid sorting a large table or group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number, spark_partition_id

from footfall.operators.joins import lookup
from footfall.scratch import materialize_with_metric

Ordering = Sequence[Column | str]


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Ordering, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in every task before the shuffle (for ``k`` below
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a skewed group is never fully shuffled.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", rank).filter(f"rank <= {k}")


def running_totals(
    df: DataFrame, order: Ordering, sum_exprs: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add cumulative sums within each group; ``sum_exprs`` maps new columns to SQL expressions.

    The rows are range-partitioned. Each partition sums its own rows and adds the totals of
    the preceding partitions, taken from an offset table with one row per partition and group.
    """
    # Range bounds are sampled, so materialize the partitions before reading them twice.
    partitioned, max_partition_id = materialize_with_metric(
        df.repartitionByRange(*by, *order).withColumn("_slice", spark_partition_id()),
        "max(_slice)",
    )
    running_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = {
        name: F.expr(f"sum({expr})").over(running_window)
        for name, expr in sum_exprs.items()
    }
    if not max_partition_id:
        # Spark put all rows in a single partition, so no further shuffle is needed.
        return partitioned.coalesce(1).withColumns(local_sums).drop("_slice")

    offset_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*by, "_slice")
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()))
        .select(
            *by,
            "_slice",
            *(F.sum(name).over(offset_window).alias(f"_{name}") for name in sum_exprs),
        )
    )
    return lookup(
        partitioned.withColumns(local_sums), offsets, [*by, "_slice"]
    ).selectExpr(
        *df.columns, *(f"{name} + coalesce(_{name}, 0) AS {name}" for name in sum_exprs)
    )


def with_row_number(
    df: DataFrame, order: Ordering, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order``."""
    return running_totals(df, order, {output_col: "1L"}, by)


def with_dense_codes(ids: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Assign distinct ids a consecutive zero-based ``code``, in id order within each group."""
    return with_row_number(ids, [column], "code", by).withColumn(
        "code", F.expr("code - 1")
    )
