"""Build market baskets: the distinct items associated with each user or business."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from footfall.operators.joins import lookup
from footfall.scratch import materialize


def basket_items(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    more_than: int = 0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Materialize distinct ``basket, item`` rows, the input format of the mining algorithms.

    Only baskets with more than ``more_than`` rows, counted before deduplication, are kept.
    """
    item_counts = _count_basket_items(df, basket_col, item_col, by)
    if more_than:
        basket_sizes = item_counts.groupBy(*by, "basket").agg(
            F.sum("count").alias("n_rows")
        )
        item_counts = lookup(
            item_counts,
            basket_sizes.filter(f"n_rows > {more_than}"),
            [*by, "basket"],
            "left_semi",
        )
    return materialize(item_counts.drop("count"))


def basket_lists(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    more_than: int = 0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the baskets of :func:`basket_items` as ``basket, items, n_rows, size``.

    Each basket is collected into one row with a sorted ``items`` array, so this is intended for
    export. The algorithms do not use it.
    """
    return (
        _count_basket_items(df, basket_col, item_col, by)
        .groupBy(*by, "basket")
        .agg(
            expr("sort_array(collect_list(item)) AS items"),
            expr("sum(count) AS n_rows"),
        )
        .filter(f"n_rows > {more_than}")
        .selectExpr("*", "bigint(size(items)) AS size")
    )


def _count_basket_items(
    df: DataFrame, basket_col: str, item_col: str, by: Sequence[str]
) -> DataFrame:
    rows = df.selectExpr(*by, f"{basket_col} AS basket", f"{item_col} AS item")
    return (
        rows.filter("basket IS NOT NULL AND item IS NOT NULL")
        .groupBy(*rows.columns)
        .count()
    )
