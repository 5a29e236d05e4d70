"""Unpivot user and business ids so that both can be processed in a single scan."""

from pyspark.sql import DataFrame


def stack_by_kind(df: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each row into two ``kind, id, partner`` rows, one per user and one per business.

    ``columns`` are additional SQL expressions to select.
    """
    return df.selectExpr(
        "stack(2, 'user', user_id, business_id, 'business', business_id, user_id)"
        " AS (kind, id, partner)",
        *columns,
    )
